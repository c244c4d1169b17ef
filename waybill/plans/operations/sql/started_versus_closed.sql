SELECT activity_date, customer_id, courier_id,
    nullif(count(*) FILTER (is_start), 0) AS started_services,
    nullif(count(*) FILTER (NOT is_start), 0) AS closed_services
FROM (
    SELECT customer_id, courier_id, unnest([true, false]) AS is_start,
        unnest([started_at::DATE, closed_at::DATE]) AS activity_date
    FROM {{service_milestones}}
)
WHERE activity_date IS NOT NULL
GROUP BY ALL
