SELECT
    date_trunc('hour', changed_at) AS hour_start,
    count(*) AS total_changes,
    count(*) FILTER (coalesce(order_date, '') = '') AS null_order_date_count,
    count(*) FILTER (coalesce(currency, '') = '') AS null_currency_count,
    count(*) FILTER (total_amount IS NULL) AS null_amount_count,
    count(*) FILTER (total_amount <= 0) AS invalid_amount_count,
    count(*) FILTER (status = 'SYSTEM_ERROR') AS system_error_count
FROM order_changes
WHERE change_type <> 'DELETE'
GROUP BY ALL
