SELECT *, year(date)::INTEGER AS year, month(date)::INTEGER AS month, day(date)::INTEGER AS day,
    (isodow(date) - 1)::INTEGER AS weekday
FROM (
    SELECT started_at::DATE AS date, count(*) AS services
    FROM {{service_milestones}}
    WHERE started_at IS NOT NULL
    GROUP BY ALL
)
