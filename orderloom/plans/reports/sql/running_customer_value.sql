SELECT
    customer_id,
    row_number() OVER in_order AS order_no,
    order_id,
    order_date,
    sum(usd)::DOUBLE AS order_usd,
    (sum(sum(usd)) OVER in_order)::DOUBLE AS running_usd,
    order_date::DATE - lag(order_date::DATE) OVER in_order AS days_since_previous
FROM facts
WHERE customer_id IS NOT NULL AND order_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY customer_id, order_date, order_id
WINDOW in_order AS (PARTITION BY customer_id ORDER BY order_date, order_id)
