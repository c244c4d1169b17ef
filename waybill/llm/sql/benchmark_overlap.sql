WITH texts AS (
    SELECT * EXCLUDE (text),
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT row_number() OVER () AS row_id, doc_id, text FROM documents
        UNION ALL BY NAME SELECT item_id, text FROM benchmark
    )
),
item_windows AS (
    SELECT DISTINCT item_id, least(len(words), 10) AS width,
        array_to_string(words[place:place + 9], ' ') AS phrase
    FROM texts, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS places (place)
    WHERE row_id IS NULL AND len(words) > 0
),
document_windows AS (
    SELECT row_id, width, unnest(generate_series(1, len(words) - width + 1)) AS place,
        unnest([
            array_to_string(words[n:n + width - 1], ' ')
            FOR n IN generate_series(1, len(words) - width + 1)
        ]) AS phrase
    FROM texts, (SELECT DISTINCT width FROM item_windows)
    WHERE row_id IS NOT NULL
),
hits AS (
    SELECT row_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM document_windows
    JOIN item_windows USING (width, phrase), unnest(range(place, place + width)) AS covered (word)
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_id)
WHERE row_id IS NOT NULL
