SELECT
    order_id,
    count(*) AS occurrence_count,
    count(DISTINCT (customer_id, order_date, total_amount, currency, status)) AS version_count,
    count(*) FILTER (total_amount > 0) AS loadable_count
FROM orders_as_read
WHERE order_id IS NOT NULL
GROUP BY ALL
HAVING occurrence_count > 1
