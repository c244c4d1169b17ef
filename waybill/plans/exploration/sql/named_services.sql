SELECT service_id, customer_id, customer_name, site_id, site_name
FROM services LEFT JOIN customers USING (customer_id) LEFT JOIN sites USING (site_id)
