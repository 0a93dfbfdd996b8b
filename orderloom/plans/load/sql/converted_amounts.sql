SELECT order_id, total_amount, coalesce(rate, 1) AS applied_rate, usd_amount FROM facts
