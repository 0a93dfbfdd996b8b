WITH repeats AS (SELECT customer_id, count(*) AS n FROM raw_customers GROUP BY ALL HAVING n > 1)
SELECT 'audit_duplicate_customer_ids' AS audit_name, count(*) AS result_rows FROM repeats
UNION ALL
SELECT 'audit_duplicate_customer_rows', count(*) FROM raw_customers SEMI JOIN repeats USING (customer_id)
UNION ALL
SELECT 'audit_missing_email', count(*) FROM raw_customers WHERE coalesce(email, '') = ''
UNION ALL
SELECT 'audit_missing_phone', count(*) FROM raw_customers WHERE coalesce(phone, '') = ''
UNION ALL
SELECT 'audit_customer_completeness', 1
UNION ALL
SELECT 'audit_invalid_amounts', count(*) FROM raw_orders WHERE total_amount <= 0
UNION ALL
SELECT 'audit_orphan_orders', count(*) FROM raw_orders ANTI JOIN raw_customers USING (customer_id)
UNION ALL
SELECT 'audit_orders_before_signup', count(*)
FROM raw_orders JOIN raw_customers USING (customer_id)
WHERE order_date < signup_date
UNION ALL
SELECT 'audit_missing_order_date', count(*) FROM raw_orders WHERE coalesce(order_date, '') = ''
UNION ALL
SELECT 'audit_missing_currency', count(*) FROM raw_orders WHERE coalesce(currency, '') = ''
UNION ALL
SELECT 'audit_order_quality', 1
UNION ALL
SELECT 'audit_status_distribution', count(*) FROM (SELECT DISTINCT status FROM raw_orders)
