SELECT unnest(['service_id', 'customer_id', 'courier_id', 'status_id']) AS column_name,
    count(*) AS row_count,
    unnest([count(DISTINCT service_id), count(DISTINCT customer_id),
        count(DISTINCT courier_id), count(DISTINCT status_id)]) AS distinct_keys,
    unnest([min(service_id), min(customer_id), min(courier_id), min(status_id)]) AS min_key,
    unnest([max(service_id), max(customer_id), max(courier_id), max(status_id)]) AS max_key
FROM status_log JOIN services USING (service_id)
