SELECT hour, status_id, count(*) AS log_rows
FROM {{status_event_times}}
WHERE service_id IS NOT NULL AND status_id BETWEEN 1 AND 6 AND hour IS NOT NULL
GROUP BY ALL
