SELECT
    grouping(order_month, currency, status)::INT AS total_level,
    order_month,
    currency,
    status,
    count(*) AS fact_rows,
    count(DISTINCT customer_id) AS customers,
    sum(usd)::DOUBLE AS usd_total,
    usd_total / fact_rows AS usd_mean
FROM (SELECT *, strftime(order_date, '%Y-%m') AS order_month FROM facts)
GROUP BY CUBE (order_month, currency, status)
HAVING fact_rows > 0
