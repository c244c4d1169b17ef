SELECT courier_id, count(DISTINCT customer_id) AS customers, count(DISTINCT site_id) AS sites
FROM services
WHERE courier_id IS NOT NULL
GROUP BY courier_id
