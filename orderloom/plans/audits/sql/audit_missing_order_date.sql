SELECT * FROM orders_as_read WHERE coalesce(order_date, '') = ''
