SELECT service_id, customer_key, courier_key, site_key
FROM services
LEFT JOIN {{dim_customer}} USING (customer_id)
LEFT JOIN {{dim_courier}} USING (courier_id)
LEFT JOIN {{dim_site}} USING (site_id)
