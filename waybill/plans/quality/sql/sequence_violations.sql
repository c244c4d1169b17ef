SELECT service_id, stage AS earlier_stage, lead(stage) OVER in_order AS later_stage,
    reached_at AS earlier_stage_at, lead(reached_at) OVER in_order AS later_stage_at
FROM (
    SELECT service_id, unnest([1, 2, 3, 4, 5]) AS place,
        unnest(['started', 'assigned', 'picked_up', 'delivered', 'closed']) AS stage,
        unnest([started_at, assigned_at, picked_up_at, delivered_at, closed_at]) AS reached_at
    FROM {{service_milestones}}
)
WHERE reached_at IS NOT NULL
WINDOW in_order AS (PARTITION BY service_id ORDER BY place)
QUALIFY earlier_stage_at > later_stage_at
