SELECT customer_name, site_name, count(*) AS services
FROM {{fact_service_daily}}
JOIN {{dim_customer}} USING (customer_key)
JOIN {{dim_site}} USING (site_key)
GROUP BY ALL
