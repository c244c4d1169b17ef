SELECT service_id, status_id, status_date, status_time, NULL::TIMESTAMP AS logged_at
FROM {{ingest_uploads}}
WHERE verdict = 'ok'
