SELECT weekday_name, services,
    printf('%.2f%%', (20000 * services + total) // (2 * total) / 100) AS share_label,
    avg_service_count
FROM (
    SELECT weekday_name, count(*) AS services, sum(count(*)) OVER () AS total,
        round(avg(service_count), 2) AS avg_service_count
    FROM {{fact_service_daily}} JOIN {{named_dates}} USING (date_key)
    GROUP BY weekday_name
)
