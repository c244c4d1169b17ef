SELECT range + 1 AS date_key, DATE '2023-01-01' + range::INTEGER AS date,
    year(date)::INTEGER AS year, month(date)::INTEGER AS month, day(date)::INTEGER AS day,
    (isodow(date) - 1)::INTEGER AS weekday, DATE '2025-02-01' AS load_date
FROM range(731)
