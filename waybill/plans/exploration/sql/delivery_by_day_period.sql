SELECT day_period, count(*) AS services, avg(delivery_s) AS avg_delivery_s
FROM {{service_lifecycles}} JOIN {{dim_hour}} ON hour = hour(picked_up_at)
WHERE delivery_s > 0
GROUP BY day_period
