SELECT
    count(*) AS total_orders,
    sum(((currency SIMILAR TO '[A-Z]{3}') IS NOT TRUE)::INT)::BIGINT AS no_currency_code_count,
    sum((ordered_at IS NULL)::INT)::BIGINT AS unreadable_date_count,
    sum(((ordered_at > ordered_at::DATE) IS TRUE)::INT)::BIGINT AS time_of_day_count
FROM (SELECT currency, read_date(order_date) AS ordered_at FROM raw_orders)
