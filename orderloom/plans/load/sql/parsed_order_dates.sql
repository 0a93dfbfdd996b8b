SELECT order_id, order_date, read_date(order_date) AS ordered_at FROM raw_orders
