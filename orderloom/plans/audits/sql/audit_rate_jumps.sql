SELECT
    *,
    lag(rate_day) OVER by_day AS previous_day,
    lag(rate) OVER by_day AS previous_rate,
    rate / previous_rate AS ratio
FROM (
    SELECT currency, rate_date::DATE AS rate_day, max(rate) AS rate
    FROM quotes
    WHERE currency <> '' AND rate > 0 AND rate_date IS NOT NULL
    GROUP BY ALL
)
WINDOW by_day AS (PARTITION BY currency ORDER BY rate_day)
QUALIFY ratio > 1.1 OR ratio < 0.9
