SELECT milestone, reached,
    (20000 * reached + total) // (2 * nullif(total, 0)) / 100 AS reached_pct,
    total - reached AS missing
FROM (
    SELECT count(*) AS total,
        unnest(['started', 'assigned', 'incident', 'picked_up', 'delivered', 'closed'])
            AS milestone,
        unnest([count(started_at), count(assigned_at), count(first_incident_at),
            count(picked_up_at), count(delivered_at), count(closed_at)]) AS reached
    FROM {{service_milestones}}
)
