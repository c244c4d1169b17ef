SELECT column_name, value_text, count(*) AS occurrences
FROM (
    SELECT 'status_id', status_id::VARCHAR FROM status_log SEMI JOIN services USING (service_id)
    UNION ALL SELECT 'incident_count', incident_count::VARCHAR FROM {{service_milestones}}
    UNION ALL SELECT 'active', active::VARCHAR FROM couriers
) AS cells (column_name, value_text)
WHERE value_text IS NOT NULL
GROUP BY ALL
