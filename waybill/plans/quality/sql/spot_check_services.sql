SELECT started_at::DATE AS start_date, day_period,
    row_number() OVER (
        PARTITION BY started_at::DATE, day_period ORDER BY started_at, service_id
    )::INTEGER AS row_position,
    service_id, started_at
FROM {{service_milestones}} JOIN {{dim_hour}} ON hour = hour(started_at)
QUALIFY row_position <= 3
