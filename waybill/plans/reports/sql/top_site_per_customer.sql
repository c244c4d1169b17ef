SELECT *,
    printf('%.2f%%', (20000 * site_services + customer_services) // (2 * customer_services) / 100)
        AS share_label
FROM (
    SELECT customer_id, customer_name, site_id, site_name, count(*) AS site_services,
        (sum(count(*)) OVER (PARTITION BY customer_id))::BIGINT AS customer_services
    FROM {{fact_service_hourly}}
    JOIN {{dim_customer}} USING (customer_key)
    JOIN {{dim_site}} USING (site_key)
    GROUP BY customer_id, customer_name, site_id, site_name
)
QUALIFY rank() OVER (PARTITION BY customer_id ORDER BY site_services DESC) = 1
