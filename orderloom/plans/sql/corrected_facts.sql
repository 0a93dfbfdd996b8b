-- The facts that a load at the corrected rates gives.
SELECT
    o.*,
    round_even(o.total_amount * coalesce(q.rate, 1) * 10000, 0) / 10000 AS usd_amount,
    try_cast(usd_amount AS DECIMAL(38, 4)) AS usd
FROM loadable o
LEFT JOIN (
    SELECT * FROM quotes ANTI JOIN corrections USING (currency, rate_date)
    UNION ALL
    SELECT * FROM corrections
) q ON o.currency IS NOT DISTINCT FROM q.currency AND o.order_date IS NOT DISTINCT FROM q.rate_date
