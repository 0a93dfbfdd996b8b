SELECT currency, status, count(order_id) AS order_count, sum(usd)::DOUBLE AS usd_total
FROM facts
GROUP BY ALL
