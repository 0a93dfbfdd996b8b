SELECT
    customer_id,
    count(DISTINCT order_day) - 1 AS repeat_days,
    max(order_day) - min(order_day) AS span_days,
    DATE '2025-01-01' - min(order_day) AS age_days
FROM facts
WHERE customer_id IS NOT NULL AND order_day < DATE '2025-01-01'
GROUP BY customer_id
