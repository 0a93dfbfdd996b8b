WITH both_loads AS (
    SELECT false AS rebuilt, order_date, customer_id, usd FROM facts
    UNION ALL
    SELECT true, order_date, customer_id, usd FROM corrected_facts
)
SELECT
    coalesce(strftime(order_date, '%Y-%m'), 'undated') AS order_month,
    rebuilt,
    count(*) AS fact_rows,
    count(DISTINCT customer_id) AS customers,
    sum(usd)::DOUBLE AS usd_total
FROM both_loads
WHERE rebuilt = (order_month BETWEEN '2024-10' AND '2024-12')
GROUP BY ALL
