SELECT *, received_at > changed_at + INTERVAL 1 HOUR AS is_late FROM order_changes
