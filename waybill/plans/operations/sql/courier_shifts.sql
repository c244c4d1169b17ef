WITH activity AS (
    SELECT courier_id, service_id, event_at,
        date_diff('second', lag(event_at) OVER in_order, event_at) AS silence_s
    FROM {{status_event_times}}
    JOIN services USING (service_id)
    SEMI JOIN couriers USING (courier_id)
    WHERE status_id BETWEEN 2 AND 5 AND event_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY courier_id ORDER BY event_at)
)
SELECT courier_id, min(event_at) AS shift_start, max(event_at) AS shift_end,
    count(*) AS log_rows, count(DISTINCT service_id) AS services
FROM (
    SELECT *,
        count(*) FILTER (silence_s > 7200) OVER (PARTITION BY courier_id ORDER BY event_at) AS shift
    FROM activity
)
GROUP BY courier_id, shift
