-- The order facts as they are stored.
SELECT order_id, customer_id, order_date, total_amount, currency, status, usd_amount FROM facts
