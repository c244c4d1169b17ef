SELECT service_id,
    abs(date_diff('second', first_incident_at, date_trunc('second', min(occurred_at)))) AS gap_s
FROM {{service_milestones}} JOIN incidents USING (service_id)
GROUP BY service_id, first_incident_at
HAVING gap_s IS NOT NULL
