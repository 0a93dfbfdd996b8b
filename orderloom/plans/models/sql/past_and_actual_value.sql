SELECT
    customer_id,
    (sum(usd) FILTER (ahead < 0))::DOUBLE AS past_usd,
    coalesce(sum(usd) FILTER (ahead BETWEEN 0 AND 179), 0)::DOUBLE AS actual_usd
FROM (SELECT *, order_day - DATE '2024-07-01' AS ahead FROM facts)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING min(ahead) < 0
