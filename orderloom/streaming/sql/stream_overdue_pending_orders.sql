WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at, update_id) AS step
    FROM order_changes
    WHERE order_id IS NOT NULL
),
placements AS (
    SELECT * FROM numbered WHERE change_type = 'INSERT' QUALIFY step = min(step) OVER (PARTITION BY order_id)
)
SELECT p.order_id, p.customer_id, p.changed_at AS placed_at, min(s.changed_at) AS settled_at
FROM placements p
LEFT JOIN numbered s
    ON s.order_id = p.order_id AND s.step > p.step AND (s.change_type = 'DELETE' OR s.status <> 'PENDING')
WHERE p.status = 'PENDING'
GROUP BY p.order_id, p.customer_id, p.changed_at
HAVING coalesce(settled_at, (SELECT max(changed_at) FROM numbered)) > p.changed_at + INTERVAL 48 HOUR
