WITH standing AS (
    SELECT *, read_date(order_date) AS ordered_at
    FROM (SELECT DISTINCT * FROM orders_as_read)
    WHERE total_amount > 0 AND coalesce(status, '') NOT IN ('CANCELLED', 'SYSTEM_ERROR')
),
priced AS (
    SELECT customer_id, total_amount * if(o.currency = 'USD', 1, q.rate) AS worth
    FROM standing o
    ASOF LEFT JOIN (
        SELECT currency, rate_date, max(rate) AS rate
        FROM quotes
        WHERE currency <> '' AND rate > 0 AND rate_date IS NOT NULL
        GROUP BY ALL
    ) q ON o.currency = q.currency AND o.ordered_at >= q.rate_date
)
SELECT
    customer_id,
    full_name,
    lifetime_value_usd AS reported_usd,
    round(total, 2)::DOUBLE AS adjusted_usd,
    coalesce(unpriced, 0) AS unpriced_orders
FROM lifetime_values
LEFT JOIN (
    SELECT
        customer_id,
        sum((round_even(worth * 10000, 0) / 10000)::DECIMAL(38, 4)) AS total,
        count(*) - count(worth) AS unpriced
    FROM priced
    GROUP BY customer_id
) USING (customer_id)
