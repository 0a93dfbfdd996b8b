WITH RECURSIVE order_months AS (
    SELECT customer_id, date_diff('month', DATE '2024-12-01', order_day) AS m, sum(usd) AS usd
    FROM facts
    WHERE customer_id IS NOT NULL AND order_day < DATE '2025-01-01'
    GROUP BY ALL
),
calendar AS (SELECT customer_id, unnest(range(min(m), 1)) AS m FROM order_months GROUP BY customer_id),
states AS (
    SELECT
        m,
        least(m - max(o.m) OVER in_order, 12) AS idle,
        lead(o.m) OVER in_order IS NOT NULL AS reorders
    FROM calendar LEFT JOIN order_months o USING (customer_id, m)
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY m)
),
chances AS (
    SELECT
        idle,
        count(m) AS observed,
        count(*) FILTER (reorders) AS reordered,
        reordered / greatest(observed, 1) AS p
    FROM range(13) AS every(idle) LEFT JOIN (SELECT * FROM states WHERE m < 0) USING (idle)
    GROUP BY idle
),
-- A state's value is its factor times the value of an order month plus the future after it.
factors(idle, factor) AS (
    SELECT idle, 0.99 * p / (1 - 0.99 * (1 - p)) FROM chances WHERE idle = 12
    UNION ALL
    SELECT c.idle, 0.99 * (p + (1 - p) * factor) FROM chances c JOIN factors f ON f.idle = c.idle + 1
)
SELECT
    idle::INT AS months_idle,
    observed,
    reordered,
    factor * (SELECT coalesce(sum(usd)::DOUBLE / count(*), 0) FROM order_months)
        / (SELECT 1 - factor FROM factors WHERE idle = 0) AS future_usd
FROM chances JOIN factors USING (idle)
