SELECT *, printf('%.2f%%', (20000 * closed + services) // (2 * services) / 100) AS closed_label
FROM (
    SELECT date_trunc('month', started_at)::DATE AS month_start, count(*) AS services,
        count(closed_at) AS closed
    FROM {{service_milestones}}
    WHERE started_at IS NOT NULL
    GROUP BY ALL
)
