SELECT hour, day_period, services,
    printf('%.2f%%', (20000 * services + total) // (2 * total) / 100) AS share_label
FROM (
    SELECT hour, day_period, count(*) AS services, sum(count(*)) OVER () AS total
    FROM {{fact_service_hourly}} JOIN {{dim_hour}} USING (hour_key)
    GROUP BY hour, day_period
)
