SELECT month_name, weekday_name, sum(services)::BIGINT AS services
FROM {{daily_requests}}
JOIN (SELECT DISTINCT month, weekday, month_name, weekday_name FROM {{named_dates}})
    USING (month, weekday)
GROUP BY ALL
