SELECT incident_id, service_id,
    min(incident_id) OVER (PARTITION BY service_id, occurred_at, courier_id, description)
        AS original_id
FROM incidents
WHERE service_id IS NOT NULL AND occurred_at IS NOT NULL
QUALIFY incident_id > original_id
