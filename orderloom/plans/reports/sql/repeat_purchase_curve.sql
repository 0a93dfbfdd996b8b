WITH buyers AS (
    SELECT list_sort(list(DISTINCT order_day)) AS days
    FROM known_purchases
    WHERE order_day <= DATE '2024-12-31'
    GROUP BY customer_id
),
waits AS (SELECT coalesce(days[2], DATE '2024-12-31') - days[1] AS wait, len(days) > 1 AS repeated FROM buyers),
steps AS (
    SELECT
        w.wait AS days_after_first,
        (SELECT count(*) FROM waits longer WHERE longer.wait >= w.wait) AS at_risk,
        count(*) AS repeaters
    FROM waits w
    WHERE repeated
    GROUP BY w.wait
)
SELECT *, 1 - product(1 - repeaters / at_risk) OVER (ORDER BY days_after_first) AS repeat_share FROM steps
