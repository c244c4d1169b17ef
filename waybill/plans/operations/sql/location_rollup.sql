SELECT
    CASE grouping(department_id, city_id, site_id)
        WHEN 0 THEN 'site' WHEN 1 THEN 'city' WHEN 3 THEN 'department' ELSE 'total'
    END AS area_level,
    coalesce(site_id, city_id, department_id) AS area_id,
    CASE area_level WHEN 'site' THEN any_value(site_name) WHEN 'city' THEN any_value(city_name)
        WHEN 'department' THEN any_value(department_name) END AS area_name,
    count(*) AS services, count(DISTINCT customer_id) AS customers,
    count(*) FILTER (incident_count > 0) AS with_incidents,
    avg(nullif(delivery_s, 0)) / 60 AS avg_delivery_min
FROM {{service_lifecycles}}
SEMI JOIN {{fact_service_daily_by_service}} USING (service_id)
JOIN sites USING (site_id)
JOIN cities USING (city_id)
JOIN departments USING (department_id)
GROUP BY ROLLUP (department_id, city_id, site_id)
