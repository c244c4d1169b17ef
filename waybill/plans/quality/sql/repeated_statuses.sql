SELECT status_id, count(*) AS services
FROM (
    SELECT service_id, status_id
    FROM status_log SEMI JOIN services USING (service_id)
    WHERE status_id IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 1
)
GROUP BY status_id
