SELECT row_number() OVER (ORDER BY site_id) AS site_key, site_id, site_name,
    address AS site_address, city_name AS site_city, department_name AS site_department,
    DATE '2025-02-01' AS load_date
FROM sites JOIN cities USING (city_id) JOIN departments USING (department_id)
