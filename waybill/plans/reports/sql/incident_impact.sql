WITH totals AS (
    SELECT if(incident_count > 0, 'Con Novedades', 'Sin Novedades') AS service_type,
        assignment_s + coalesce(pickup_s, 0) + coalesce(delivery_s, 0) + coalesce(closing_s, 0)
            AS seconds
    FROM {{service_lifecycles}}
    WHERE assignment_s > 0
),
quartiles AS (
    SELECT service_type, quantile_cont(seconds, 0.25) AS q1, quantile_cont(seconds, 0.75) AS q3
    FROM totals
    GROUP BY service_type
)
SELECT service_type, count(*) AS services,
    (200 * sum(seconds) + 3600 * services) // (7200 * services) / 100 AS avg_hours,
    (min(seconds) + 18) // 36 / 100 AS min_hours,
    (max(seconds) + 18) // 36 / 100 AS max_hours,
    ((2 * median(seconds))::BIGINT + 36) // 72 / 100 AS median_hours
FROM totals JOIN quartiles USING (service_type)
WHERE seconds <= q3 + 1.5 * (q3 - q1)
GROUP BY service_type
