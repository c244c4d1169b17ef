WITH RECURSIVE identifiers AS (
    SELECT customer_id, unnest([1, 2, 3]) AS kind,
        translate(trim(unnest([tax_id, email, phone]), ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS value
    FROM customers
),
links AS (
    SELECT unnest([customer_id, hub]) AS account, unnest([hub, customer_id]) AS other
    FROM (
        SELECT customer_id, min(customer_id) OVER (PARTITION BY kind, value) AS hub
        FROM identifiers
        WHERE value <> ''
    )
),
reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM customers
    UNION
    SELECT other, origin FROM reached JOIN links ON account = customer_id WHERE origin < other
)
SELECT customer_id, group_id, count(*) OVER firm AS group_size,
    coalesce(sum(orders) OVER firm, 0)::BIGINT AS group_services
FROM (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY customer_id)
LEFT JOIN (SELECT customer_id, count(*) AS orders FROM services GROUP BY ALL) USING (customer_id)
WINDOW firm AS (PARTITION BY group_id)
