SELECT service_id, phase, seconds,
    printf('%02d:%02d:%02d', total // 3600, total % 3600 // 60, total % 60) AS duration_text
FROM (
    SELECT *, coalesce(seconds, 0) AS total
    FROM (
        SELECT service_id,
            unnest(['assignment', 'incident', 'pickup', 'delivery', 'closing']) AS phase,
            unnest([assignment_s, incident_s, pickup_s, delivery_s, closing_s]) AS seconds
        FROM {{phase_durations}}
    )
)
