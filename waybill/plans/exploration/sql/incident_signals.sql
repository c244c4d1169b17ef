SELECT 'log' AS origin, service_id, event_at AS occurred_at
FROM {{status_event_times}}
WHERE status_id = 3
UNION ALL
SELECT 'report', service_id, occurred_at FROM incidents
