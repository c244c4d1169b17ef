SELECT service_id, status_id, uploaded_event_at, min(event_at) AS logged_event_at
FROM (
    SELECT service_id, status_id, min(status_date + status_time::TIME) AS uploaded_event_at
    FROM {{uploads_as_log_rows}} SEMI JOIN services USING (service_id)
    WHERE status_id IN (1, 2, 4, 5, 6)
    GROUP BY ALL
)
LEFT JOIN {{status_event_times}} USING (service_id, status_id)
GROUP BY ALL
HAVING (logged_event_at <= uploaded_event_at) IS NOT TRUE
