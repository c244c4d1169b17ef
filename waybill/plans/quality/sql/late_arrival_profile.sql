SELECT date_trunc('month', logged_at)::DATE AS month_start,
    CASE WHEN delay_s IS NULL THEN 'untimed' WHEN delay_s < 0 THEN 'early'
        WHEN delay_s < 60 THEN 'minute' WHEN delay_s < 3600 THEN 'hour'
        WHEN delay_s < 86400 THEN 'day' WHEN delay_s < 604800 THEN 'week'
        ELSE 'later' END AS delay_band,
    count(*) AS log_rows, max(delay_s) AS max_delay_s
FROM (
    SELECT logged_at, date_diff('second', event_at, date_trunc('second', logged_at)) AS delay_s
    FROM {{status_event_times}}
)
GROUP BY ALL
