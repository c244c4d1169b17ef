SELECT description, count(*) AS occurrences
FROM {{fact_service_incident}}
GROUP BY description
