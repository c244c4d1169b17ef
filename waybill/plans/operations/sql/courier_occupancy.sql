WITH steps AS (
    SELECT courier_id, unnest([assigned_at, delivered_at]) AS moment, unnest([1, -1]) AS step
    FROM {{service_milestones}}
    WHERE assigned_at < delivered_at
),
stretches AS (
    SELECT courier_id, greatest(moment, TIMESTAMP '2023-01-01') AS since,
        least(lead(moment) OVER in_order, TIMESTAMP '2025-01-01') AS until
    FROM steps
    GROUP BY courier_id, moment
    WINDOW in_order AS (PARTITION BY courier_id ORDER BY moment)
    QUALIFY sum(sum(step)) OVER in_order > 0 AND since < until
),
busy AS (
    SELECT courier_id, clock_hour,
        sum(date_diff(
            'second', greatest(since, clock_hour), least(until, clock_hour + INTERVAL 1 HOUR)
        )) AS seconds
    FROM (
        SELECT *, unnest(range(date_trunc('hour', since), until, INTERVAL 1 HOUR)) AS clock_hour
        FROM stretches
    )
    GROUP BY courier_id, clock_hour
),
totals AS (
    SELECT city_id, (isodow(clock_hour) - 1)::INTEGER AS weekday, hour(clock_hour)::INTEGER AS hour,
        count(*) FILTER (
            seconds > 0 OR (
                coalesce(clock_hour::DATE >= joined_on, true)
                AND coalesce(clock_hour::DATE <= left_on, true)
            )
        ) AS courier_hours,
        coalesce(sum(seconds), 0)::BIGINT AS busy_s
    FROM couriers
    CROSS JOIN range(TIMESTAMP '2023-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 HOUR)
        AS calendar (clock_hour)
    LEFT JOIN busy USING (courier_id, clock_hour)
    GROUP BY ALL
)
SELECT *, busy_s / nullif(3600 * courier_hours, 0) AS occupancy FROM totals
