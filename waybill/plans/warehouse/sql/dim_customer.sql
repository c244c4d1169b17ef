SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id, customer_name,
    tax_id, type_name AS customer_type, sector, email, phone, address, contact_name,
    city_name AS city, DATE '2025-02-01' AS load_date
FROM customers LEFT JOIN customer_types USING (customer_type_id) LEFT JOIN cities USING (city_id)
