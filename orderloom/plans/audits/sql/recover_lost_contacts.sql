WITH ranked AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY customer_id
            ORDER BY signup_date DESC NULLS LAST, full_name NULLS LAST, email NULLS LAST, phone NULLS LAST
        ) AS place
    FROM customer_records
    WHERE customer_id IS NOT NULL
)
SELECT customer_id, contact, given AS last_value, signup_date AS recorded_at
FROM ranked UNPIVOT (given FOR contact IN (email, phone))
WHERE given <> ''
QUALIFY place = min(place) OVER (PARTITION BY customer_id, contact) AND place > 1
