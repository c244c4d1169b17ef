SELECT site_id, count(*) AS services, avg(delivery_s) AS avg_delivery_s,
    min(delivery_s) AS min_delivery_s, max(delivery_s) AS max_delivery_s
FROM {{service_lifecycles}}
WHERE delivery_s > 0
GROUP BY site_id
