WITH dimension AS (
    SELECT 'loaded' AS stage, COLUMNS(*)::VARCHAR FROM dim_customers
    UNION ALL
    SELECT 'merged', COLUMNS(*)::VARCHAR FROM merged_customers
),
orders AS (
    SELECT 'loaded' AS stage, COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (usd_amount + 0 AS usd_amount) FROM fct_orders)
    UNION ALL
    SELECT 'merged', COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (usd_amount + 0 AS usd_amount) FROM merged_facts)
),
cells AS (
    SELECT 'dim_customers' AS table_name, *
    FROM dimension UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE stage)))
    UNION ALL
    SELECT 'fct_orders', * FROM orders UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE stage)))
),
places AS (
    SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INTEGER AS column_no
    FROM (VALUES
        ('dim_customers', ['customer_id', 'full_name', 'email', 'phone', 'signup_date']),
        ('fct_orders', ['order_id', 'customer_id', 'order_date', 'total_amount', 'currency', 'status', 'usd_amount'])
    ) layouts(table_name, names)
)
SELECT
    stage, table_name, column_name, column_no,
    count(cells.stage) AS row_count, row_count - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count
FROM (SELECT *, unnest(['loaded', 'merged']) AS stage FROM places)
LEFT JOIN cells USING (stage, table_name, column_name)
GROUP BY stage, table_name, column_name, column_no
