WITH states AS (
    SELECT customer_id, customer_name, customer_type_id, sector, city_id,
        NULL::TIMESTAMP AS valid_from
    FROM customers
    UNION ALL
    SELECT customer_id, customer_name, customer_type_id, sector, city_id, effective_at
    FROM customer_edits
    QUALIFY row_number() OVER (PARTITION BY customer_id, effective_at ORDER BY edit_id DESC) = 1
),
versions AS (
    SELECT *
    FROM states
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER in_order = 1
        OR customer_name IS DISTINCT FROM lag(customer_name) OVER in_order
        OR customer_type_id IS DISTINCT FROM lag(customer_type_id) OVER in_order
        OR sector IS DISTINCT FROM lag(sector) OVER in_order
        OR city_id IS DISTINCT FROM lag(city_id) OVER in_order
)
SELECT customer_id, (row_number() OVER in_order)::INTEGER AS version_number,
    customer_name, customer_type_id, sector, city_id, valid_from,
    lead(valid_from) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM versions
WINDOW in_order AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
