SELECT field, text, count(*) AS lines
FROM (
    SELECT unnest(['service_id', 'status_id']) AS field, trim(unnest(parts[1:2]), ' ') AS text
    FROM (SELECT string_split(raw_line, ',') AS parts FROM status_uploads)
    WHERE len(parts) = 4
)
WHERE NOT regexp_full_match(text, '[0-9]{1,18}')
GROUP BY ALL
