SELECT year, month_name, services,
    printf('%.2f%%', (20000 * services + total) // (2 * total) / 100) AS share_label
FROM (
    SELECT year, month, month_name, count(*) AS services,
        sum(count(*)) OVER (PARTITION BY year) AS total
    FROM {{fact_service_daily}} JOIN {{named_dates}} USING (date_key)
    GROUP BY year, month, month_name
)
