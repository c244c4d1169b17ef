SELECT service_id, assignment_s, incident_s, pickup_s, delivery_s, closing_s
FROM {{service_lifecycles}}
