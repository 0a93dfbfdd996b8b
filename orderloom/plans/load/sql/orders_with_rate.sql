SELECT order_id, customer_id, order_date, total_amount, currency, status, rate AS rate_to_usd FROM facts
