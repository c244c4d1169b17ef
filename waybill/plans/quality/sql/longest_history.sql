SELECT service_id,
    row_number() OVER (ORDER BY event_at NULLS LAST, status_id NULLS LAST) AS row_position,
    status_id, event_at
FROM {{status_event_times}}
WHERE service_id = (
    SELECT service_id
    FROM status_log SEMI JOIN services USING (service_id)
    GROUP BY service_id
    ORDER BY count(*) DESC, service_id
    LIMIT 1
)
