WITH fields AS (
    SELECT upload_id, len(parts) = 4 AS complete,
        trim(parts[1], ' ') AS service, trim(parts[2], ' ') AS status, trim(parts[3], ' ') AS day,
        split_part(trim(parts[4], ' '), '.', 1) AS clock_time
    FROM (SELECT upload_id, string_split(raw_line, ',') AS parts FROM status_uploads)
)
SELECT upload_id,
    CASE WHEN complete AND regexp_full_match(service, '[0-9]{1,18}')
        THEN TRY_CAST(service AS BIGINT) END AS service_id,
    CASE WHEN complete AND regexp_full_match(status, '[0-9]{1,18}')
        THEN TRY_CAST(status AS BIGINT) END AS status_id,
    CASE WHEN complete AND regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND day >= '0001'
        THEN TRY_CAST(day AS DATE) END AS status_date,
    CASE WHEN complete AND regexp_full_match(clock_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
        THEN clock_time END AS status_time,
    CASE WHEN complete IS NOT TRUE THEN 'bad_shape'
        WHEN service_id IS NULL OR status_id IS NULL THEN 'bad_number'
        WHEN status_date IS NULL THEN 'bad_date'
        WHEN status_time IS NULL THEN 'bad_time'
        ELSE 'ok' END AS verdict
FROM fields
