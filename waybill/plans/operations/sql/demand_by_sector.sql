SELECT date_trunc('month', started_at)::DATE AS month_start, sector, count(*) AS services
FROM {{service_milestones}} AS service
LEFT JOIN {{dim_customer_history}} AS version
    ON version.customer_id = service.customer_id
    AND started_at >= coalesce(valid_from, '-infinity')
    AND started_at < coalesce(valid_to, 'infinity')
WHERE started_at IS NOT NULL
GROUP BY ALL
