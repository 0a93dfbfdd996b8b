SELECT * FROM orders_as_read WHERE status = 'COMPLETED' AND coalesce(total_amount, 0) <= 0
