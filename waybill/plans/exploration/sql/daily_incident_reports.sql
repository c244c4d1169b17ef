SELECT occurred_at::DATE AS incident_date, count(*) AS reports
FROM incidents
GROUP BY ALL
