-- One row per column of the warehouse, with its type and all its values as text.
WITH wide AS (
    SELECT 'dim_date' AS table_name,
        {sql_type: typeof(min(COLUMNS(*))), cells: list(COLUMNS(*)::VARCHAR)}
    FROM {{dim_date}}
    UNION ALL BY NAME
    SELECT 'dim_hour' AS table_name,
        {sql_type: typeof(min(COLUMNS(*))), cells: list(COLUMNS(*)::VARCHAR)}
    FROM {{dim_hour}}
    UNION ALL BY NAME
    SELECT 'dim_customer' AS table_name,
        {sql_type: typeof(min(COLUMNS(*))), cells: list(COLUMNS(*)::VARCHAR)}
    FROM {{dim_customer}}
    UNION ALL BY NAME
    SELECT 'dim_courier' AS table_name,
        {sql_type: typeof(min(COLUMNS(*))), cells: list(COLUMNS(*)::VARCHAR)}
    FROM {{dim_courier}}
    UNION ALL BY NAME
    SELECT 'dim_site' AS table_name,
        {sql_type: typeof(min(COLUMNS(*))), cells: list(COLUMNS(*)::VARCHAR)}
    FROM {{dim_site}}
    UNION ALL BY NAME
    SELECT 'dim_incident' AS table_name,
        {sql_type: typeof(min(COLUMNS(*))), cells: list(COLUMNS(*)::VARCHAR)}
    FROM {{dim_incident}}
    UNION ALL BY NAME
    SELECT 'dim_status' AS table_name,
        {sql_type: typeof(min(COLUMNS(*))), cells: list(COLUMNS(*)::VARCHAR)}
    FROM {{dim_status}}
    UNION ALL BY NAME
    SELECT 'fact_service_snapshot' AS table_name,
        {sql_type: typeof(min(COLUMNS(*))), cells: list(COLUMNS(*)::VARCHAR)}
    FROM {{fact_service_snapshot}}
    UNION ALL BY NAME
    SELECT 'fact_service_hourly' AS table_name,
        {sql_type: typeof(min(COLUMNS(*))), cells: list(COLUMNS(*)::VARCHAR)}
    FROM {{fact_service_hourly}}
    UNION ALL BY NAME
    SELECT 'fact_service_daily' AS table_name,
        {sql_type: typeof(min(COLUMNS(*))), cells: list(COLUMNS(*)::VARCHAR)}
    FROM {{fact_service_daily}}
    UNION ALL BY NAME
    SELECT 'fact_service_incident' AS table_name,
        {sql_type: typeof(min(COLUMNS(*))), cells: list(COLUMNS(*)::VARCHAR)}
    FROM {{fact_service_incident}}
)
SELECT table_name, column_name, content.sql_type, content.cells
FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE content)
