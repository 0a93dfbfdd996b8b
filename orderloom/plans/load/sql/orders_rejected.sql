SELECT (SELECT count(*) FROM raw_orders) - count(*) AS orders_rejected, count(*) AS orders_kept
FROM loadable
