SELECT service_id, status_id, logged_at,
    CASE WHEN regexp_full_match(clock_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
        THEN status_date + TRY_CAST(clock_time AS TIME) END AS event_at,
    hour(event_at)::INTEGER AS hour,
    CASE WHEN hour < 6 THEN 'Madrugada' WHEN hour < 12 THEN 'Mañana'
        WHEN hour < 18 THEN 'Tarde' WHEN hour < 24 THEN 'Noche' END AS day_period
FROM (SELECT *, split_part(status_time, '.', 1) AS clock_time FROM status_log)
