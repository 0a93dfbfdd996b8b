SELECT
    customer_id,
    DATE '2025-01-01' - max(order_day) AS recency_days,
    count(*) AS frequency,
    sum(usd)::DOUBLE AS monetary_usd
FROM known_purchases
WHERE order_day < DATE '2025-01-01'
GROUP BY customer_id
