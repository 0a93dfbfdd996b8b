SELECT order_id, customer_id, order_date, usd_amount, status
FROM facts
WHERE order_day >= DATE '2024-07-01' AND status IN ('COMPLETED', 'CANCELLED', 'PENDING')
