SELECT service_id, date, customer_name, sector, site_name, site_city
FROM {{fact_service_daily_by_service}}
JOIN {{dim_date}} USING (date_key)
JOIN {{dim_customer}} USING (customer_key)
JOIN {{dim_site}} USING (site_key)
