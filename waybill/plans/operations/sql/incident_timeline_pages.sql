SELECT service_id, page, list(event_at ORDER BY event_at) AS incident_times,
    count(*) AS timed_incidents, min(event_at) AS first_incident_at,
    max(event_at) AS last_incident_at
FROM (
    SELECT service_id, event_at,
        (row_number() OVER (PARTITION BY service_id ORDER BY event_at) - 1) // 1000 + 1 AS page
    FROM {{status_event_times}} SEMI JOIN services USING (service_id)
    WHERE status_id = 3 AND event_at IS NOT NULL
)
GROUP BY service_id, page
