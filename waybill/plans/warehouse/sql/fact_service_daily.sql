SELECT hourly_key AS daily_key, * EXCLUDE (hourly_key, hour_key)
FROM {{fact_service_hourly}}
