WITH versions AS (
    SELECT *
    FROM customer_records
    WHERE customer_id IS NOT NULL AND signup_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, signup_date ORDER BY full_name NULLS LAST, email NULLS LAST, phone NULLS LAST
    ) = 1
)
SELECT
    f.order_id, f.customer_id, f.order_date, f.usd_amount,
    CASE
        WHEN (f.customer_id IN (SELECT customer_id FROM raw_customers)) IS NOT TRUE THEN 'orphan'
        WHEN f.order_date IS NULL THEN 'undated'
        WHEN v.signup_date IS NULL THEN 'no_version'
        ELSE 'matched'
    END AS match_kind,
    v.signup_date AS version_date,
    v.full_name,
    if(v.signup_date IS NULL, NULL, coalesce(v.email, 'unknown@domain.com')) AS email,
    regexp_replace(v.phone, '\P{Nd}', '', 'g') AS phone
FROM facts f
ASOF LEFT JOIN versions v ON f.customer_id = v.customer_id AND f.order_date >= v.signup_date
