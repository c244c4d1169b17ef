SELECT service_id, status_id, event_at::DATE AS status_date,
    strftime(event_at, '%H:%M:%S') AS status_time, count(*) AS log_rows,
    max(logged_at) AS last_logged_at
FROM {{status_event_times}}
WHERE service_id IS NOT NULL AND status_id IS NOT NULL AND event_at IS NOT NULL
GROUP BY service_id, status_id, event_at
HAVING count(*) > 1
