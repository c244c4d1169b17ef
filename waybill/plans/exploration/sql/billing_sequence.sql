SELECT row_number() OVER (ORDER BY closed_at, service_id) AS sequence_number,
    service_id, customer_id, closed_at
FROM {{service_milestones}}
WHERE closed_at IS NOT NULL
