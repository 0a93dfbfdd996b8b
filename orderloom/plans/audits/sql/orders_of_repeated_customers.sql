SELECT *
FROM orders_as_read o
WHERE (SELECT count(*) FROM raw_customers c WHERE c.customer_id = o.customer_id) >= 2
