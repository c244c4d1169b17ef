SELECT phase || '_s' AS column_name,
    row_number() OVER (
        PARTITION BY phase ORDER BY count(*) DESC, coalesce(max(seconds), 0)
    )::INTEGER AS value_rank,
    duration_text, count(*) AS occurrences
FROM {{duration_texts}}
GROUP BY phase, duration_text
QUALIFY value_rank <= 5
