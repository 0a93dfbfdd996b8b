WITH daily AS (
    SELECT currency, order_day - DATE '2024-07-01' AS ahead, count(*) AS n
    FROM facts
    WHERE currency SIMILAR TO '[A-Z]{3}'
    GROUP BY ALL
),
horizon AS (
    SELECT currency, coalesce(sum(n) FILTER (ahead >= -28), 0) / 28 AS baseline_rows, range(56) AS days
    FROM daily
    WHERE ahead < 0
    GROUP BY currency
)
SELECT currency, DATE '2024-07-01' + ahead::INT AS order_day, coalesce(n, 0) AS actual_rows, baseline_rows
FROM (SELECT *, unnest(days) AS ahead FROM horizon) LEFT JOIN daily USING (currency, ahead)
