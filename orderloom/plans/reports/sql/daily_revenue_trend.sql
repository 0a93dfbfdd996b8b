WITH days AS (
    SELECT order_day, count(*) AS fact_rows, sum(usd) AS total
    FROM facts
    WHERE order_day IS NOT NULL AND status IS DISTINCT FROM 'SYSTEM_ERROR'
    GROUP BY ALL
)
SELECT
    d.order_day,
    d.fact_rows,
    d.total::DOUBLE AS usd_total,
    (sum(e.total) FILTER (d.order_day - e.order_day < 7))::DOUBLE AS usd_7d,
    (sum(e.total) FILTER (d.order_day - e.order_day < 28))::DOUBLE AS usd_28d,
    (sum(e.total) FILTER (d.order_day - e.order_day < day(d.order_day)))::DOUBLE AS usd_month_to_date,
    (sum(e.total) FILTER (d.order_day - e.order_day = 364))::DOUBLE AS usd_year_before
FROM days d JOIN days e ON e.order_day BETWEEN d.order_day - 364 AND d.order_day
GROUP BY ALL
