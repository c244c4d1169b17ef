SELECT row_number() OVER (ORDER BY status_id) AS status_key, status_id, status_name, description,
    DATE '2025-02-01' AS load_date
FROM statuses
