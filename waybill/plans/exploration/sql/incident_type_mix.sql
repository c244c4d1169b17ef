SELECT * EXCLUDE (total), (20000 * reports + total) // (2 * total) / 100 AS share_pct
FROM (
    SELECT month_start, incident_type_id, count(*) AS reports,
        sum(count(*)) OVER (PARTITION BY month_start) AS total
    FROM (SELECT *, date_trunc('month', occurred_at)::DATE AS month_start FROM incidents)
    GROUP BY month_start, incident_type_id
)
