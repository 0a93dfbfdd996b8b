WITH verdicts(check_name, fails) AS (
    SELECT 'customer_undated', signup_date IS NULL FROM dim_customers
    UNION ALL
    SELECT 'order_undated', order_date IS NULL FROM facts
    UNION ALL
    SELECT 'order_id_repeated', count(order_id) OVER (PARTITION BY order_id) > 1 FROM facts
    UNION ALL
    SELECT 'order_orphaned', c.customer_id IS NULL
    FROM facts f LEFT JOIN dim_customers c ON f.customer_id = c.customer_id
    UNION ALL
    SELECT 'rate_defaulted', rate IS NULL AND currency IS DISTINCT FROM 'USD' FROM facts
),
limits(check_name, limit_pct) AS (
    VALUES ('customer_undated', 5), ('order_undated', 5), ('order_id_repeated', 5),
        ('order_orphaned', 5), ('rate_defaulted', 10)
),
checks AS (
    SELECT
        check_name,
        count(fails) AS checked_rows,
        count(*) FILTER (fails) AS failed_rows,
        limit_pct,
        100 * failed_rows <= limit_pct * checked_rows AS passed
    FROM limits LEFT JOIN verdicts USING (check_name)
    GROUP BY check_name, limit_pct
)
SELECT *, bool_and(passed) OVER () AS published FROM checks
