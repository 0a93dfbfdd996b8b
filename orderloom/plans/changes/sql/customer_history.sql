WITH events AS (
    SELECT *, true AS present FROM dim_customers WHERE customer_id IS NOT NULL
    UNION ALL BY NAME
    SELECT *, change_type <> 'DELETE' AS present
    FROM customer_changes
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY update_id DESC) = 1
),
effective AS (
    SELECT *, CASE WHEN present THEN [full_name, email, phone, signup_date::VARCHAR] END AS state
    FROM events
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
)
SELECT
    customer_id,
    count(state) OVER in_order AS version_no,
    full_name, email, phone, signup_date,
    changed_at AS valid_from,
    lead(changed_at) OVER in_order AS valid_to
FROM effective
WINDOW in_order AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
QUALIFY present
