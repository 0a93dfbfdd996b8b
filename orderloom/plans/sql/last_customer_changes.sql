-- The last change of each customer.
SELECT *
FROM customer_changes
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1
