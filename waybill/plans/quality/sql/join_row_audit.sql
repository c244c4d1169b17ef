SELECT unnest([1, 2, 3, 4]) AS lookup_order,
    unnest(['dim_date', 'dim_customer', 'dim_courier', 'dim_hour']) AS dimension_name,
    (SELECT count(*) FROM {{service_milestones}}) AS rows_before,
    count(*) AS rows_after,
    count(*) - unnest([count(date_key), count(customer_key), count(courier_key), count(hour_key)])
        AS unmatched_rows
FROM {{fact_service_snapshot}}
