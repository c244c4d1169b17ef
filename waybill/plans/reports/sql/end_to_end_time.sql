SELECT completed,
    sign(total) * ((200 * abs(total) + 60 * n) // (120 * n)) / 100 AS avg_minutes,
    sign(total) * ((200 * abs(total) + 3600 * n) // (7200 * n)) / 100 AS avg_hours,
    sign(total) * ((200 * abs(total) + 86400 * n) // (172800 * n)) / 100 AS avg_days,
    sign(shortest) * ((abs(shortest) + 18) // 36) / 100 AS min_hours,
    sign(longest) * ((abs(longest) + 18) // 36) / 100 AS max_hours
FROM (
    SELECT count(*) AS completed, count(seconds) AS n, sum(seconds) AS total,
        min(seconds) AS shortest, max(seconds) AS longest
    FROM (
        SELECT date_diff('second', started_at, closed_at) AS seconds
        FROM {{service_milestones}}
        WHERE closed_at IS NOT NULL
    )
)
