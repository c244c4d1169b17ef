SELECT
    row_number() OVER (ORDER BY service_id, event_at NULLS LAST, status_id NULLS LAST)
        AS row_position,
    service_id, status_id, event_at
FROM {{status_event_times}} SEMI JOIN services USING (service_id)
