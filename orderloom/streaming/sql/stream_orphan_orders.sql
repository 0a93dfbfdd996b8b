SELECT update_id, order_id, customer_id, changed_at
FROM order_changes o ANTI JOIN raw_customers USING (customer_id)
WHERE change_type = 'INSERT'
    AND changed_at + INTERVAL 24 HOUR < (SELECT max(changed_at) FROM order_updates)
    AND changed_at + INTERVAL 24 HOUR < (SELECT max(changed_at) FROM customer_updates)
    AND NOT EXISTS (
        SELECT 1
        FROM customer_updates c
        WHERE c.customer_id = o.customer_id
            AND c.change_type <> 'DELETE'
            AND c.changed_at <= o.changed_at + INTERVAL 24 HOUR
    )
