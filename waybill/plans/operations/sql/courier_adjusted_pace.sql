-- Odd steps hold the couriers' effects and even steps the sites'.
WITH RECURSIVE taken AS (
    SELECT courier_id, site_id, ln(delivery_s) - avg(ln(delivery_s)) OVER () AS y
    FROM {{service_lifecycles}}
    WHERE delivery_s > 0 AND courier_id IS NOT NULL AND site_id IS NOT NULL
),
both_ways AS (
    SELECT y, unnest([0, 1]) AS parity, unnest([site_id, courier_id]) AS given,
        unnest([courier_id, site_id]) AS estimated
    FROM taken
),
effects (step, id, services, effect) AS (
    SELECT 0, site_id, count(*), 0::DOUBLE FROM taken GROUP BY site_id
    UNION ALL
    SELECT step + 1, estimated, count(*), avg(y - effect)
    FROM effects JOIN both_ways ON given = id AND parity = step % 2
    WHERE step < 19
    GROUP BY step, estimated
)
SELECT id AS courier_id, services, exp(max(effect) FILTER (step = 1)) AS raw_pace,
    exp(max(effect) FILTER (step = 19)) AS adjusted_pace
FROM effects
WHERE step IN (1, 19)
GROUP BY id, services
