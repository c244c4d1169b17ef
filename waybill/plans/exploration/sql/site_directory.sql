SELECT site_id,
    coalesce(nullif(site_name, ''), 'No especificado') AS site_name,
    coalesce(nullif(address, ''), 'No especificado') AS address,
    coalesce(nullif(city_name, ''), 'No especificado') AS city_name
FROM sites LEFT JOIN cities USING (city_id)
