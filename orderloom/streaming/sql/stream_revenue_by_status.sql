SELECT
    order_date::DATE AS order_day,
    status,
    count(*) AS fact_rows,
    sum(usd_amount::DECIMAL(38, 4))::DOUBLE AS usd_total
FROM changed_facts
GROUP BY ALL
