SELECT phase, count(seconds) AS services,
    (200 * sum(seconds) + 60 * services) // (120 * nullif(services, 0)) / 100 AS avg_minutes,
    (200 * sum(seconds) + 3600 * services) // (7200 * nullif(services, 0)) / 100 AS avg_hours,
    (200 * min(seconds) + 60) // 120 / 100 AS min_minutes,
    (200 * max(seconds) + 60) // 120 / 100 AS max_minutes,
    ((200 * median(seconds))::BIGINT + 60) // 120 / 100 AS median_minutes
FROM (VALUES ('Asignación'), ('Recogida'), ('Entrega'), ('Cierre')) AS phases (phase)
LEFT JOIN {{measured_phases}} USING (phase)
GROUP BY phase
