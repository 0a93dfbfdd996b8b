SELECT *, amount_total * base_rate AS constant_usd, usd_total / constant_usd AS rate_effect
FROM (
    SELECT
        strftime(order_date, '%Y-%m') AS order_month,
        currency,
        fsum(total_amount) AS amount_total,
        sum(usd)::DOUBLE AS usd_total
    FROM facts
    WHERE rate > 0 AND currency IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN (
    SELECT strftime(rate_date + INTERVAL 1 YEAR, '%Y-%m') AS order_month, currency, favg(rate) AS base_rate
    FROM quotes
    WHERE rate > 0
    GROUP BY ALL
) USING (order_month, currency)
