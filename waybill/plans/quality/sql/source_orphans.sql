WITH links (table_name, column_name) AS (
    VALUES ('status_log', 'service_id'), ('status_log', 'status_id'),
        ('services', 'customer_id'), ('services', 'courier_id'), ('services', 'site_id'),
        ('incidents', 'service_id'), ('incidents', 'courier_id'),
        ('customers', 'customer_type_id'), ('customers', 'city_id'),
        ('couriers', 'city_id'), ('sites', 'city_id'), ('cities', 'department_id')
),
uses (table_name, column_name, id) AS (
    SELECT 'status_log', 'service_id', service_id FROM status_log
    UNION ALL SELECT 'status_log', 'status_id', status_id FROM status_log
    UNION ALL SELECT 'services', 'customer_id', customer_id FROM services
    UNION ALL SELECT 'services', 'courier_id', courier_id FROM services
    UNION ALL SELECT 'services', 'site_id', site_id FROM services
    UNION ALL SELECT 'incidents', 'service_id', service_id FROM incidents
    UNION ALL SELECT 'incidents', 'courier_id', courier_id FROM incidents
    UNION ALL SELECT 'customers', 'customer_type_id', customer_type_id FROM customers
    UNION ALL SELECT 'customers', 'city_id', city_id FROM customers
    UNION ALL SELECT 'couriers', 'city_id', city_id FROM couriers
    UNION ALL SELECT 'sites', 'city_id', city_id FROM sites
    UNION ALL SELECT 'cities', 'department_id', department_id FROM cities
),
known (column_name, id) AS (
    SELECT 'service_id', service_id FROM services
    UNION ALL SELECT 'status_id', status_id FROM statuses
    UNION ALL SELECT 'customer_id', customer_id FROM customers
    UNION ALL SELECT 'courier_id', courier_id FROM couriers
    UNION ALL SELECT 'site_id', site_id FROM sites
    UNION ALL SELECT 'customer_type_id', customer_type_id FROM customer_types
    UNION ALL SELECT 'city_id', city_id FROM cities
    UNION ALL SELECT 'department_id', department_id FROM departments
)
SELECT links.table_name, links.column_name,
    count(uses.table_name) AS row_count,
    count(uses.table_name) - count(uses.id) AS null_rows,
    count(uses.id) - count(known.id) AS orphan_rows,
    count(DISTINCT uses.id) - count(DISTINCT known.id) AS orphan_ids
FROM links
LEFT JOIN uses ON uses.table_name = links.table_name AND uses.column_name = links.column_name
LEFT JOIN known ON known.column_name = uses.column_name AND known.id = uses.id
GROUP BY links.table_name, links.column_name
