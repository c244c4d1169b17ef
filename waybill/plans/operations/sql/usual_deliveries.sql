SELECT service_id, courier_id, delivery_s,
    2.5 * quantile_cont(delivery_s, 0.75) OVER courier
        - 1.5 * quantile_cont(delivery_s, 0.25) OVER courier AS fence_s
FROM {{service_lifecycles}}
WHERE delivery_s > 0 AND courier_id IS NOT NULL
WINDOW courier AS (PARTITION BY courier_id)
QUALIFY delivery_s <= fence_s
