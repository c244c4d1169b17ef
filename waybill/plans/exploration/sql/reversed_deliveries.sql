SELECT courier_id, count(*) AS services,
    min(date_diff('second', picked_up_at, delivered_at)) / 60 AS worst_minutes
FROM {{service_milestones}}
WHERE delivered_at < picked_up_at
GROUP BY courier_id
