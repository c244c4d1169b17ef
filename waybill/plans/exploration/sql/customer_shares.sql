SELECT customer_id, services, (20000 * services + total) // (2 * total) / 100 AS share_pct
FROM (
    SELECT customer_id, count(*) AS services, sum(count(*)) OVER () AS total
    FROM services
    GROUP BY customer_id
)
