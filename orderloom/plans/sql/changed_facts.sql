-- The facts that the last change of each order leaves behind.
SELECT
    o.order_id, o.customer_id, o.order_date, o.total_amount, o.currency, o.status,
    round_even(o.total_amount * coalesce(q.rate, 1) * 10000, 0) / 10000 AS usd_amount
FROM (
    SELECT * REPLACE (read_date(order_date) AS order_date)
    FROM order_changes
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
) o
LEFT JOIN quotes q
    ON o.currency IS NOT DISTINCT FROM q.currency AND o.order_date IS NOT DISTINCT FROM q.rate_date
WHERE o.change_type <> 'DELETE' AND o.total_amount > 0
