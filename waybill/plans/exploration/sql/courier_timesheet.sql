SELECT courier_id, month_start, shifts,
    printf('%02d:%02d:%02d', total // 3600, total % 3600 // 60, total % 60) AS worked_text
FROM (
    SELECT courier_id, date_trunc('month', shift_start)::DATE AS month_start, count(*) AS shifts,
        sum(date_diff('second', shift_start, shift_end))::BIGINT AS total
    FROM {{courier_shifts}}
    GROUP BY ALL
)
