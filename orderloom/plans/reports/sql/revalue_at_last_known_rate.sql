SELECT
    f.order_id, f.customer_id, f.order_date, f.total_amount, f.currency, f.usd_amount,
    q.rate_date,
    q.last_rate,
    round_even(f.total_amount * q.last_rate * 10000, 0) / 10000 AS revalued_usd
FROM facts f
ASOF LEFT JOIN (
    SELECT currency, rate_date, max(rate) AS last_rate
    FROM quotes
    WHERE rate > 0 AND rate_date IS NOT NULL
    GROUP BY ALL
) q ON f.currency = q.currency AND f.order_date >= q.rate_date
WHERE f.rate IS NULL AND f.currency NOT IN ('', 'USD')
