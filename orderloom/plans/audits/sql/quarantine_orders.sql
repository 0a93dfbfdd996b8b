SELECT
    o.*,
    concat_ws(
        ',',
        if(count(order_id) OVER (PARTITION BY order_id) <> 1, 'bad_id', NULL),
        if(coalesce(total_amount, 0) <= 0, 'bad_amount', NULL),
        if(read_date(order_date) IS NULL, 'bad_date', NULL),
        if(coalesce(currency, '') = '', 'no_currency', NULL),
        if(status = 'SYSTEM_ERROR', 'system_error', NULL),
        if(c.customer_id IS NULL, 'orphan', NULL),
        if(read_date(order_date)::DATE < first_signup, 'before_signup', NULL)
    ) AS reasons
FROM orders_as_read o
LEFT JOIN (
    SELECT customer_id, min(signup_date)::DATE AS first_signup FROM customer_records GROUP BY ALL
) c ON o.customer_id = c.customer_id
QUALIFY reasons <> ''
