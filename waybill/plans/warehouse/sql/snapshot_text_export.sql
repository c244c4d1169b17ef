SELECT service_id,
    started_at::DATE AS started_date, strftime(started_at, '%H:%M:%S') AS started_time,
    assigned_at::DATE AS assigned_date, strftime(assigned_at, '%H:%M:%S') AS assigned_time,
    first_incident_at::DATE AS first_incident_date,
    strftime(first_incident_at, '%H:%M:%S') AS first_incident_time,
    last_incident_at::DATE AS last_incident_date,
    strftime(last_incident_at, '%H:%M:%S') AS last_incident_time,
    picked_up_at::DATE AS picked_up_date, strftime(picked_up_at, '%H:%M:%S') AS picked_up_time,
    delivered_at::DATE AS delivered_date, strftime(delivered_at, '%H:%M:%S') AS delivered_time,
    closed_at::DATE AS closed_date, strftime(closed_at, '%H:%M:%S') AS closed_time,
    max(duration_text) FILTER (phase = 'assignment') AS assignment_text,
    max(duration_text) FILTER (phase = 'incident') AS incident_text,
    max(duration_text) FILTER (phase = 'pickup') AS pickup_text,
    max(duration_text) FILTER (phase = 'delivery') AS delivery_text,
    max(duration_text) FILTER (phase = 'closing') AS closing_text,
    incident_count
FROM {{service_milestones}} JOIN {{duration_texts}} USING (service_id)
GROUP BY ALL
