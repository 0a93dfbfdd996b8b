WITH placed AS (
    SELECT
        *,
        (changed_at < lag(changed_at) OVER in_order + INTERVAL 30 MINUTE) IS NOT TRUE AS opens
    FROM order_changes
    WHERE change_type = 'INSERT' AND order_id IS NOT NULL AND customer_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY changed_at)
)
SELECT
    customer_id,
    min(changed_at) AS burst_start,
    max(changed_at) AS burst_end,
    count(DISTINCT order_id) AS order_count
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY customer_id ORDER BY changed_at) AS burst FROM placed)
GROUP BY customer_id, burst
HAVING order_count >= 2
