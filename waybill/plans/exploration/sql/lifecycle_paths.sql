SELECT coalesce(array_to_string(stages, ' > '), '') AS path,
    coalesce(len(stages), 0)::INTEGER AS length,
    stages[1] AS first_stage, stages[-1] AS last_stage, count(*) AS services
FROM (
    SELECT list(stage ORDER BY reached_at, place) FILTER (reached_at IS NOT NULL) AS stages
    FROM (
        SELECT service_id, unnest([1, 2, 3, 4, 5]) AS place,
            unnest(['started', 'assigned', 'picked_up', 'delivered', 'closed']) AS stage,
            unnest([started_at, assigned_at, picked_up_at, delivered_at, closed_at]) AS reached_at
        FROM {{service_milestones}}
    )
    GROUP BY service_id
)
GROUP BY stages
