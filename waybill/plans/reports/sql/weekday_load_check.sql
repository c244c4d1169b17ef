SELECT weekday, count(*) AS services
FROM {{fact_service_daily}} JOIN {{dim_date}} USING (date_key)
GROUP BY weekday
