SELECT date_trunc('month', started_at)::DATE AS month_start, phase, count(*) AS services,
    quantile_cont(seconds, 0.25) AS q1_s, quantile_cont(seconds, 0.5) AS median_s,
    quantile_cont(seconds, 0.75) AS q3_s
FROM {{measured_phases}}
WHERE started_at IS NOT NULL
GROUP BY ALL
