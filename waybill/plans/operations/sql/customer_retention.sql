WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', started_at)::DATE AS month_start
    FROM {{service_milestones}}
    WHERE started_at IS NOT NULL AND customer_id IS NOT NULL
),
cells AS (
    SELECT cohort_month, date_diff('month', cohort_month, month_start)::INTEGER AS months_later,
        count(*) AS customers
    FROM (SELECT *, min(month_start) OVER (PARTITION BY customer_id) AS cohort_month FROM active)
    GROUP BY ALL
)
SELECT cells.*,
    (20000 * cells.customers + cohort.customers) // (2 * cohort.customers) / 100 AS retained_pct
FROM cells JOIN cells AS cohort USING (cohort_month)
WHERE cohort.months_later = 0
