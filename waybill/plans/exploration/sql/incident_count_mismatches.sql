SELECT service_id, count(*) FILTER (origin = 'log') AS log_rows,
    count(*) FILTER (origin = 'report') AS reports
FROM {{incident_signals}}
WHERE service_id IS NOT NULL
GROUP BY service_id
HAVING log_rows <> reports
