SELECT customer_id, services,
    sign(seconds) * ((abs(seconds) + 18 * services) // (36 * services)) / 100 AS avg_hours
FROM (
    SELECT customer_id, count(*) AS services,
        sum(date_diff('second', started_at, delivered_at)) AS seconds
    FROM {{service_milestones}}
    WHERE started_at IS NOT NULL AND delivered_at IS NOT NULL
    GROUP BY customer_id
)
