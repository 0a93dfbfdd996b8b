-- The orders that the load keeps, with their dates read.
SELECT * REPLACE (read_date(order_date) AS order_date) FROM orders_as_read WHERE total_amount > 0
