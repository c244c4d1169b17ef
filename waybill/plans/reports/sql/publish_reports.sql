SELECT 'demand_by_month' AS report_name, count(*) AS row_count FROM {{demand_by_month}}
UNION ALL SELECT 'demand_by_weekday', count(*) FROM {{demand_by_weekday}}
UNION ALL SELECT 'demand_by_hour', count(*) FROM {{demand_by_hour}}
UNION ALL SELECT 'customer_monthly_demand', count(*) FROM {{customer_monthly_demand}}
UNION ALL SELECT 'courier_scorecard', count(*) FROM {{courier_scorecard}}
UNION ALL SELECT 'top_site_per_customer', count(*) FROM {{top_site_per_customer}}
UNION ALL SELECT 'end_to_end_time', count(*) FROM {{end_to_end_time}}
UNION ALL SELECT 'phase_bottlenecks', count(*) FROM {{phase_bottlenecks}}
UNION ALL SELECT 'incident_frequency', count(*) FROM {{incident_frequency}}
UNION ALL SELECT 'incident_impact', count(*) FROM {{incident_impact}}
UNION ALL SELECT 'customer_site_demand', count(*) FROM {{customer_site_demand}}
UNION ALL SELECT 'weekday_load_check', count(*) FROM {{weekday_load_check}}
