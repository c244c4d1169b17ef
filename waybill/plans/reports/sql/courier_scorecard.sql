SELECT courier_id, count(*) AS services,
    avg(nullif(assignment_s, 0)) / 60 AS avg_assignment_min,
    avg(nullif(pickup_s, 0)) / 60 AS avg_pickup_min,
    avg(nullif(delivery_s, 0)) / 60 AS avg_delivery_min,
    avg(nullif(closing_s, 0)) / 60 AS avg_closing_min,
    count(*) FILTER (incident_count > 0) AS with_incidents,
    count(closed_at) AS completed,
    (20000 * count(closed_at) + count(*)) // (2 * count(*)) / 100 AS completed_pct
FROM {{service_lifecycles}} SEMI JOIN couriers USING (courier_id)
GROUP BY courier_id
