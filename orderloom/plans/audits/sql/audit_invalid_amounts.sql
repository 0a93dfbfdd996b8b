SELECT * FROM orders_as_read WHERE total_amount <= 0
