SELECT 'raw_customers' AS table_name, count(*) AS row_count FROM raw_customers
UNION ALL SELECT 'raw_orders', count(*) FROM raw_orders
UNION ALL SELECT 'exchange_rates', count(*) FROM exchange_rates
UNION ALL SELECT 'dim_customers', count(*) FROM dim_customers
UNION ALL SELECT 'fct_orders', count(*) FROM fct_orders
