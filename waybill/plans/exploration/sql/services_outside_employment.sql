SELECT service_id, courier_id, assigned_at, joined_on, left_on
FROM {{service_milestones}} JOIN couriers USING (courier_id)
WHERE assigned_at < joined_on OR assigned_at >= left_on + 1
