SELECT
    order_id,
    if(order_date <> '', 0, 1) AS null_order_date,
    if(currency <> '', 0, 1) AS null_currency,
    if(total_amount IS NULL, 1, 0) AS null_amount,
    if(total_amount <= 0, 1, 0) AS invalid_amount,
    if(status = 'SYSTEM_ERROR', 1, 0) AS system_error
FROM orders_as_read
