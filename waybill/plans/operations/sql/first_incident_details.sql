SELECT service_id,
    any_value(occurred_at ORDER BY place) AS occurred_at,
    any_value(courier_id ORDER BY place) AS courier_id,
    any_value(incident_type_id ORDER BY place) AS incident_type_id,
    any_value(description ORDER BY place) AS description
FROM (
    SELECT *, row_number() OVER (ORDER BY occurred_at NULLS LAST, incident_id) AS place
    FROM incidents
)
WHERE service_id IS NOT NULL
GROUP BY service_id
