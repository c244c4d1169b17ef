SELECT customer_id, courier_id, count(*) AS services
FROM services
GROUP BY ALL
