SELECT site_id, courier_id, count(*) AS services
FROM services
WHERE site_id IS NOT NULL AND courier_id IS NOT NULL
GROUP BY site_id, courier_id
QUALIFY rank() OVER (PARTITION BY site_id ORDER BY count(*) DESC) = 1
