SELECT service_id, site_id, delivery_s, avg(delivery_s) OVER (PARTITION BY site_id) AS site_avg_s
FROM {{service_lifecycles}}
WHERE delivery_s > 0 AND site_id IS NOT NULL
QUALIFY delivery_s > 2 * site_avg_s
