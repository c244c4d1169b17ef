SELECT description, count(*) AS occurrences
FROM {{fact_service_incident_by_service}}
GROUP BY description
