SELECT range + 1 AS hour_key, range::INTEGER AS hour,
    CASE WHEN range < 6 THEN 'Madrugada' WHEN range < 12 THEN 'Mañana'
        WHEN range < 18 THEN 'Tarde' ELSE 'Noche' END AS day_period,
    DATE '2025-02-01' AS load_date
FROM range(24)
