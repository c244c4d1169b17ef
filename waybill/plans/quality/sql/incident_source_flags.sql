SELECT service_id,
    EXISTS (FROM status_log AS l WHERE l.service_id = s.service_id) AS has_log,
    EXISTS (FROM status_log AS l WHERE l.service_id = s.service_id AND l.status_id = 3)
        AS has_incident_status,
    EXISTS (FROM incidents AS i WHERE i.service_id = s.service_id) AS has_incident_report
FROM services AS s
