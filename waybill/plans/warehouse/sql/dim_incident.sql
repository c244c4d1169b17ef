SELECT row_number() OVER (ORDER BY incident_id) AS incident_key, incident_id, incident_type_id,
    description, DATE '2025-02-01' AS load_date
FROM incidents
