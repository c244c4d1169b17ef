SELECT table_name, row_count, unresolved_rows::BIGINT AS unresolved_rows,
    DATE '2025-02-01' AS load_date
FROM (
    SELECT 'dim_date', count(*), 0 FROM {{dim_date}}
    UNION ALL SELECT 'dim_hour', count(*), 0 FROM {{dim_hour}}
    UNION ALL SELECT 'dim_customer', count(*), 0 FROM {{dim_customer}}
    UNION ALL SELECT 'dim_courier', count(*), 0 FROM {{dim_courier}}
    UNION ALL SELECT 'dim_site', count(*), 0 FROM {{dim_site}}
    UNION ALL SELECT 'dim_incident', count(*), 0 FROM {{dim_incident}}
    UNION ALL SELECT 'dim_status', count(*), 0 FROM {{dim_status}}
    UNION ALL SELECT 'fact_service_snapshot', count(*),
        count(*) - count(date_key + customer_key + courier_key + hour_key)
    FROM {{fact_service_snapshot}}
    UNION ALL SELECT 'fact_service_hourly', count(*),
        count(*) - count(date_key + customer_key + site_key + courier_key + hour_key)
    FROM {{fact_service_hourly}}
    UNION ALL SELECT 'fact_service_daily', count(*),
        count(*) - count(date_key + customer_key + site_key + courier_key)
    FROM {{fact_service_daily}}
    UNION ALL SELECT 'fact_service_incident', count(*),
        count(*) - count(date_key + customer_key + incident_key)
    FROM {{fact_service_incident}}
) AS counts (table_name, row_count, unresolved_rows)
