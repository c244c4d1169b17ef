SELECT service_id, started_at, customer_id, courier_id, NULL::VARCHAR AS review_note,
    DATE '2025-02-01' AS load_date
FROM {{service_milestones}}
WHERE closed_at IS NULL
