WITH steps AS (
    SELECT courier_id, unnest([assigned_at, delivered_at]) AS moment, unnest([1, -1]) AS step
    FROM {{service_milestones}} SEMI JOIN couriers USING (courier_id)
    WHERE assigned_at < delivered_at
),
loads AS (
    SELECT courier_id, moment, count(*) FILTER (step = 1) AS taken,
        sum(sum(step)) OVER in_order AS held,
        date_diff('second', moment, lead(moment) OVER in_order) AS lasted_s
    FROM steps
    GROUP BY courier_id, moment
    WINDOW in_order AS (PARTITION BY courier_id ORDER BY moment)
)
SELECT courier_id, sum(taken)::BIGINT AS services, max(held)::BIGINT AS peak_services,
    first(moment ORDER BY held DESC, moment) AS peak_at,
    (sum(lasted_s) FILTER (held > 0))::BIGINT AS busy_s
FROM loads
GROUP BY courier_id
