SELECT *
FROM (
    SELECT service_id, started_at,
        unnest(['Asignación', 'Recogida', 'Entrega', 'Cierre']) AS phase,
        unnest([assignment_s, pickup_s, delivery_s, closing_s]) AS seconds
    FROM {{service_lifecycles}}
)
WHERE seconds > 0
