WITH outcomes AS (
    SELECT link_mode, header.service_id,
        CASE WHEN logged.service_id IS NULL THEN 'not_logged'
            WHEN started_at IS NULL THEN 'never_started'
            WHEN year(started_at) NOT IN (2023, 2024) THEN 'outside_calendar'
            WHEN customer_key IS NULL THEN 'no_customer'
            WHEN courier_key IS NULL THEN 'no_courier'
            WHEN site_key IS NULL THEN 'no_site'
            ELSE 'loaded' END AS outcome
    FROM (
        SELECT service_id, unnest(['reference', 'service']) AS link_mode,
            unnest([customer_id, site_id]) AS linked_site
        FROM services
    ) AS header
    LEFT JOIN {{fact_service_snapshot}} AS logged ON logged.service_id = header.service_id
    LEFT JOIN {{dim_site}} ON site_id = linked_site
)
SELECT link_mode, outcome, count(service_id) AS services
FROM (
    SELECT link_mode,
        unnest(['not_logged', 'never_started', 'outside_calendar', 'no_customer', 'no_courier',
            'no_site', 'loaded']) AS outcome
    FROM (VALUES ('reference'), ('service')) AS modes (link_mode)
)
LEFT JOIN outcomes USING (link_mode, outcome)
GROUP BY link_mode, outcome
