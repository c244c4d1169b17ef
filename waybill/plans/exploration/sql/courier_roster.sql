SELECT courier_id, city_id, active, DATE '2025-02-01' AS load_date
FROM couriers
WHERE (joined_on > load_date OR left_on < load_date) IS NOT TRUE
