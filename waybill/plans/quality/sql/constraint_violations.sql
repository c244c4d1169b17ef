WITH declared AS (
    SELECT table_name, column_name,
        CASE WHEN NOT ends_with(column_name, '_key') THEN NULL
            WHEN table_name LIKE 'fact%' AND column_name IN (
                'date_key', 'hour_key', 'customer_key', 'courier_key', 'site_key', 'incident_key'
            ) THEN 'foreign_key'
            ELSE 'primary_key' END AS key_rule,
        column_name IN (
            'load_date', 'customer_id', 'incident_id', 'status_id', 'service_id', 'service_count',
            'date', 'year', 'month', 'day', 'weekday', 'hour', 'day_period'
        ) AS required,
        CASE WHEN column_name IN ('customer_name', 'email', 'contact_name', 'site_name') THEN 255
            WHEN column_name IN ('customer_type', 'sector', 'city', 'operating_city', 'site_city',
                'site_department', 'status_name') THEN 100
            WHEN column_name IN ('tax_id', 'phone', 'day_period') THEN 50 END AS max_length
    FROM {{warehouse_columns}}
),
rules AS (
    SELECT table_name, column_name, max_length,
        unnest([key_rule, if(required, 'not_null', NULL), if(max_length > 0, 'max_length', NULL)])
            AS rule_name
    FROM declared
),
tallies AS (
    SELECT *, bool_or(table_name LIKE 'dim%') OVER (PARTITION BY column_name, cell) AS in_dimension
    FROM (
        SELECT table_name, column_name, cell, count(*) AS n
        FROM (SELECT table_name, column_name, unnest(cells) AS cell FROM {{warehouse_columns}})
        GROUP BY ALL
    )
)
SELECT table_name, column_name, rule_name,
    coalesce(sum(n) FILTER (
        CASE rule_name WHEN 'primary_key' THEN cell IS NULL OR n > 1
            WHEN 'foreign_key' THEN cell IS NOT NULL AND NOT in_dimension
            WHEN 'not_null' THEN cell IS NULL
            ELSE length(cell) > max_length END
    ), 0)::BIGINT AS violations
FROM rules LEFT JOIN tallies USING (table_name, column_name)
WHERE rule_name IS NOT NULL
GROUP BY ALL
