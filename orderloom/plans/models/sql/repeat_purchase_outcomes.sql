SELECT
    customer_id,
    count(*) FILTER (ahead < 0) AS past_orders,
    -max(ahead) FILTER (ahead < 0) AS recency_days,
    bool_or(ahead BETWEEN 0 AND 179) AS bought_again
FROM (SELECT *, order_day - DATE '2024-07-01' AS ahead FROM facts)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING past_orders > 0
