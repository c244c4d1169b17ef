SELECT service_id, customer_id, courier_id,
    min(event_at) FILTER (status_id = 1) AS started_at,
    min(event_at) FILTER (status_id = 2) AS assigned_at,
    min(event_at) FILTER (status_id = 3) AS first_incident_at,
    max(event_at) FILTER (status_id = 3) AS last_incident_at,
    min(event_at) FILTER (status_id = 4) AS picked_up_at,
    min(event_at) FILTER (status_id = 5) AS delivered_at,
    min(event_at) FILTER (status_id = 6) AS closed_at,
    count(*) FILTER (status_id = 3) AS incident_count,
    count(*) FILTER (uploaded) AS uploaded_rows,
    count(*) FILTER (uploaded AND status_id = 3) AS uploaded_incidents
FROM (
    SELECT service_id, status_id, event_at, false AS uploaded FROM {{status_event_times}}
    UNION ALL
    SELECT service_id, status_id, status_date + status_time::TIME, true
    FROM {{ingest_uploads}} WHERE verdict = 'ok'
)
JOIN services USING (service_id)
WHERE status_id BETWEEN 1 AND 6
GROUP BY ALL
