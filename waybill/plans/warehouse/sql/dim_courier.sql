SELECT row_number() OVER (ORDER BY courier_id) AS courier_key, courier_id, joined_on, left_on,
    coalesce(nullif(city_name, ''), 'No especificado') AS operating_city, active,
    DATE '2025-02-01' AS load_date
FROM couriers LEFT JOIN cities USING (city_id)
