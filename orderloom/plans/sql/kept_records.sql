-- The current record of each customer id, contacts still raw.
SELECT *
FROM customer_records
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY signup_date DESC NULLS LAST, full_name NULLS LAST, email NULLS LAST, phone NULLS LAST
) = 1
