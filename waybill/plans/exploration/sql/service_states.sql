SELECT service_id,
    CASE WHEN closed_at IS NOT NULL THEN 'closed' WHEN delivered_at IS NOT NULL THEN 'delivered'
        WHEN picked_up_at IS NOT NULL THEN 'picked_up' WHEN assigned_at IS NOT NULL THEN 'assigned'
        WHEN started_at IS NOT NULL THEN 'started' ELSE 'unknown' END AS state
FROM services LEFT JOIN {{service_milestones}} USING (service_id)
