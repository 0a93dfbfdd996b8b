SELECT
    currency,
    rate_date,
    count(*) AS row_count,
    count(*) > 1 AS repeated,
    count(DISTINCT [rate]) > 1 AS conflicting,
    bool_or(coalesce(rate, 0) <= 0) AS bad_rate,
    (currency <> '' AND rate_date = rate_date::DATE) IS NOT TRUE AS bad_key
FROM quotes
GROUP BY currency, rate_date
HAVING repeated OR conflicting OR bad_rate OR bad_key
