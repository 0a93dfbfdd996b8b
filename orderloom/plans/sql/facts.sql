-- The order facts, with the outcome of their rate lookup, their day and their dollars as a decimal.
-- The statements that add up this decimal hold for totals below 10**34.
SELECT
    o.*,
    round_even(o.total_amount * coalesce(q.rate, 1) * 10000, 0) / 10000 AS usd_amount,
    try_cast(usd_amount AS DECIMAL(38, 4)) AS usd,
    o.order_date::DATE AS order_day,
    q.rate,
    q.found
FROM loadable o
LEFT JOIN (SELECT *, true AS found FROM quotes) q
    ON o.currency IS NOT DISTINCT FROM q.currency AND o.order_date IS NOT DISTINCT FROM q.rate_date
