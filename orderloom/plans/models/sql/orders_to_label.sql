SELECT
    * EXCLUDE (status),
    (currency SIMILAR TO '[A-Z]{3}' AND read_date(order_date) >= DATE '2024-07-01') IS TRUE AS is_test
FROM orders_as_read
WHERE total_amount > 0 AND (is_test OR coalesce(currency, '') = '')
