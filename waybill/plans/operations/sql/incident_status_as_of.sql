SELECT incident_id, incidents.service_id, status_id, event_at AS status_since,
    date_diff('second', event_at, date_trunc('second', occurred_at)) AS waited_s
FROM incidents
ASOF LEFT JOIN (
    SELECT service_id, event_at, max(status_id) AS status_id
    FROM {{status_event_times}}
    WHERE status_id IN (1, 2, 4, 5, 6) AND event_at IS NOT NULL
    GROUP BY ALL
) AS stages ON stages.service_id = incidents.service_id AND occurred_at >= event_at
