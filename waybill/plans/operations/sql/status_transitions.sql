SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT service_id) AS services,
    avg(wait_s) AS avg_wait_s, max(wait_s) AS max_wait_s
FROM (
    SELECT service_id, lag(status_id) OVER in_order AS from_status, status_id AS to_status,
        date_diff('second', lag(event_at) OVER in_order, event_at) AS wait_s
    FROM (
        SELECT DISTINCT service_id, status_id, event_at
        FROM {{status_event_times}} SEMI JOIN services USING (service_id)
        WHERE status_id BETWEEN 1 AND 6 AND event_at IS NOT NULL
    )
    WINDOW in_order AS (PARTITION BY service_id ORDER BY event_at, status_id)
)
WHERE from_status IS NOT NULL
GROUP BY from_status, to_status
