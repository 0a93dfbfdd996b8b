SELECT
    customer_id,
    order_date::DATE AS order_day,
    currency,
    total_amount,
    count(DISTINCT order_id) AS order_count,
    min(order_id) AS first_order_id,
    max(order_id) AS last_order_id
FROM loadable
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY ALL
HAVING order_count > 1
