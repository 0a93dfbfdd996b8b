SELECT
    count(*) AS total_orders,
    nullif(count(*), 0) - count(nullif(order_date, '')) AS null_order_date_count,
    nullif(count(*), 0) - count(nullif(currency, '')) AS null_currency_count,
    nullif(count(*), 0) - count(total_amount) AS null_amount_count,
    sum(((total_amount <= 0) IS TRUE)::INT)::BIGINT AS invalid_amount_count,
    sum((status IS NOT DISTINCT FROM 'SYSTEM_ERROR')::INT)::BIGINT AS system_error_count
FROM orders_as_read
