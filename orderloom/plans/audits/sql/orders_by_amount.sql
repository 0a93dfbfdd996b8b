SELECT * FROM orders_as_read
