SELECT services.*, milestones.* EXCLUDE (service_id, customer_id, courier_id),
    abs(date_diff('second', started_at, assigned_at)) AS assignment_s,
    abs(date_diff('second', first_incident_at, last_incident_at)) AS incident_s,
    abs(date_diff('second', coalesce(last_incident_at, assigned_at), picked_up_at)) AS pickup_s,
    abs(date_diff('second', picked_up_at, delivered_at)) AS delivery_s,
    abs(date_diff('second', delivered_at, closed_at)) AS closing_s
FROM {{service_milestones}} AS milestones JOIN services USING (service_id)
