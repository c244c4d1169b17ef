WITH stages AS (
    SELECT date, services,
        CASE WHEN closed <= date THEN 'closed' WHEN delivered <= date THEN 'delivered'
            WHEN picked_up <= date THEN 'picked_up' WHEN assigned <= date THEN 'assigned'
            WHEN started <= date THEN 'started' END AS stage
    FROM {{dim_date}}
    LEFT JOIN (
        SELECT started_at::DATE AS started, assigned_at::DATE AS assigned,
            picked_up_at::DATE AS picked_up, delivered_at::DATE AS delivered,
            closed_at::DATE AS closed, count(*) AS services
        FROM {{service_milestones}}
        GROUP BY ALL
    ) ON least(started, assigned, picked_up, delivered) <= date
)
SELECT date AS backlog_date,
    sum(if(stage = 'started', services, 0))::BIGINT AS awaiting_assignment,
    sum(if(stage = 'assigned', services, 0))::BIGINT AS awaiting_pickup,
    sum(if(stage = 'picked_up', services, 0))::BIGINT AS in_transit,
    sum(if(stage = 'delivered', services, 0))::BIGINT AS awaiting_closing,
    sum(if(stage <> 'closed', services, 0))::BIGINT AS open_services
FROM stages
GROUP BY date
