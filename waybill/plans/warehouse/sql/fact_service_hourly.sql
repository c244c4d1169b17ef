SELECT row_number() OVER (ORDER BY service_id) AS hourly_key,
    date_key, customer_key, site_key, courier_key, hour_key, service_id,
    count(*) AS service_count, DATE '2025-02-01' AS load_date
FROM {{fact_service_snapshot}}
JOIN {{dim_customer}} USING (customer_key)
JOIN {{dim_site}} ON site_id = customer_id
WHERE date_key IS NOT NULL AND courier_key IS NOT NULL AND hour_key IS NOT NULL
GROUP BY date_key, customer_key, site_key, courier_key, hour_key, service_id
