SELECT row_number() OVER (ORDER BY incident_id, services.service_id) AS service_incident_key,
    date_key, customer_key, incident_key, occurred_at::DATE AS incident_date,
    incidents.description, DATE '2025-02-01' AS load_date
FROM incidents
JOIN services ON services.customer_id = incidents.incident_id
LEFT JOIN {{dim_incident}} USING (incident_id)
LEFT JOIN {{dim_customer}} USING (customer_id)
LEFT JOIN {{dim_date}} ON date = occurred_at::DATE
