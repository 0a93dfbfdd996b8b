SELECT
    feed,
    changed_at::DATE AS change_day,
    count(DISTINCT update_id) AS changes,
    count(*) - changes AS repeated_deliveries,
    count(DISTINCT update_id) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS late_changes,
    count(DISTINCT update_id) FILTER (row_key IS NULL) AS idless_changes,
    max(date_sub('second', changed_at, received_at)) AS longest_delay_seconds
FROM (
    SELECT 'customer_updates' AS feed, customer_id AS row_key, * FROM customer_updates
    UNION ALL BY NAME
    SELECT 'order_updates' AS feed, order_id AS row_key, * FROM order_updates
)
GROUP BY feed, change_day
