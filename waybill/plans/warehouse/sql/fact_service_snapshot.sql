SELECT row_number() OVER (ORDER BY service_id) AS snapshot_key, service_id,
    date_key, customer_key, courier_key, hour_key,
    started_at, assigned_at, first_incident_at, last_incident_at, picked_up_at, delivered_at,
    closed_at, assignment_s, incident_s, pickup_s, delivery_s, closing_s, incident_count,
    DATE '2025-02-01' AS load_date
FROM {{service_lifecycles}}
LEFT JOIN {{dim_customer}} USING (customer_id)
LEFT JOIN {{dim_courier}} USING (courier_id)
LEFT JOIN {{dim_date}} ON date = started_at::DATE
LEFT JOIN {{dim_hour}} ON hour = hour(started_at)
