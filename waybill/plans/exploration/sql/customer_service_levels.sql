SELECT customer_id, count(*) AS services,
    count(*) FILTER (date_diff('second', started_at, assigned_at) <= 1800) AS assigned_in_time,
    count(*) FILTER (incident_count > 0) AS with_incidents,
    avg(delivery_s) FILTER (delivery_s > 0 AND incident_count > 0) AS avg_troubled_delivery_s,
    avg(delivery_s) FILTER (delivery_s > 0 AND incident_count = 0) AS avg_smooth_delivery_s
FROM {{service_lifecycles}}
GROUP BY customer_id
