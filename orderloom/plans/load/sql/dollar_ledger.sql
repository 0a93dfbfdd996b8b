SELECT order_id, customer_id, status, usd_amount AS amount, order_day AS booked_on FROM facts
