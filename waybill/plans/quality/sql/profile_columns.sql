SELECT table_name, column_name,
    CASE sql_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(sql_type) END AS data_type,
    coalesce(list_count(cells), 0) AS non_null_rows,
    coalesce(len(cells) - list_count(cells), 0) AS null_rows
FROM {{warehouse_columns}}
WHERE table_name IN (
    'dim_customer', 'dim_courier', 'dim_site', 'dim_incident', 'dim_status', 'fact_service_snapshot'
)
