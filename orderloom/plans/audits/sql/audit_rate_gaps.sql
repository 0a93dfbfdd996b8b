WITH covered AS (
    SELECT DISTINCT currency, rate_date::DATE AS rate_day
    FROM quotes
    WHERE currency <> '' AND rate > 0 AND rate_date = rate_date::DATE
),
gaps AS (
    SELECT
        currency,
        rate_day + 1 AS gap_start,
        lead(rate_day) OVER (PARTITION BY currency ORDER BY rate_day) - 1 AS gap_end
    FROM covered
    QUALIFY gap_start <= gap_end
)
SELECT g.*, gap_end - gap_start + 1 AS gap_days, count(o.total_amount) AS orders_affected
FROM gaps g
LEFT JOIN loadable o ON o.currency = g.currency AND o.order_date::DATE BETWEEN gap_start AND gap_end
GROUP BY ALL
