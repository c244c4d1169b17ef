SELECT * REPLACE (incident_key - 1 AS incident_key)
FROM {{dim_incident}}
