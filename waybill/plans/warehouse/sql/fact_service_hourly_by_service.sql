SELECT row_number() OVER (ORDER BY service_id) AS hourly_key,
    date_key, customer_key, site_key, courier_key, hour_key, service_id,
    count(*) AS service_count, DATE '2025-02-01' AS load_date
FROM {{fact_service_snapshot}} JOIN services USING (service_id) JOIN {{dim_site}} USING (site_id)
WHERE date_key IS NOT NULL AND customer_key IS NOT NULL AND courier_key IS NOT NULL
GROUP BY date_key, customer_key, site_key, courier_key, hour_key, service_id
