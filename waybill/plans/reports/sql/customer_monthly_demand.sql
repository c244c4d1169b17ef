SELECT customer_id, customer_name, year, month_name, count(*) AS services
FROM {{fact_service_hourly}}
JOIN {{named_dates}} USING (date_key)
JOIN {{dim_customer}} USING (customer_key)
GROUP BY ALL
