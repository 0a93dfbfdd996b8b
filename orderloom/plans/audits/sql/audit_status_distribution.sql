SELECT
    status,
    count(*) AS order_count,
    round(1000 * order_count / (SELECT count(*) FROM raw_orders)) / 10 AS pct
FROM raw_orders
GROUP BY status
