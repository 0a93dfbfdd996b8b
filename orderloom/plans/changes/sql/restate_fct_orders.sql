SELECT
    currency, order_date AS rate_date, new_rate, rows_before, rows_after, usd_before, usd_after
FROM (SELECT currency, rate_date AS order_date, rate AS new_rate FROM corrections)
JOIN (
    SELECT currency, order_date, count(*) AS rows_before, sum(usd)::DOUBLE AS usd_before
    FROM facts
    GROUP BY ALL
) USING (currency, order_date)
JOIN (
    SELECT currency, order_date, count(*) AS rows_after, sum(usd)::DOUBLE AS usd_after
    FROM corrected_facts
    GROUP BY ALL
) USING (currency, order_date)
