SELECT row_number() OVER (ORDER BY total_s DESC, service_id)::INTEGER AS row_position, *
FROM (
    SELECT service_id, customer_id, courier_id,
        date_diff('second', started_at, closed_at) AS total_s
    FROM {{service_milestones}}
)
WHERE total_s IS NOT NULL
QUALIFY row_position <= 100
