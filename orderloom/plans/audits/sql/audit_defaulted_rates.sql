SELECT cause, currency, count(*) AS fact_rows, fsum(total_amount) AS amount_total
FROM (
    SELECT
        *,
        CASE
            WHEN currency = 'USD' THEN 'usd'
            WHEN coalesce(currency, '') = '' THEN 'missing_currency'
            WHEN found THEN 'null_rate'
            WHEN (currency IN (SELECT currency FROM quotes)) IS NOT TRUE THEN 'unknown_currency'
            WHEN order_date IS NULL THEN 'no_date'
            WHEN order_date <> order_day THEN 'time_of_day'
            ELSE 'no_rate_that_day'
        END AS cause
    FROM facts
    WHERE rate IS NULL
)
GROUP BY ALL
