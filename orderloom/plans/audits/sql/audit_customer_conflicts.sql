SELECT
    customer_id,
    count(*) AS row_count,
    count(DISTINCT [r.full_name]) AS name_values,
    count(DISTINCT [r.email]) AS email_values,
    count(DISTINCT [r.phone]) AS phone_values,
    count(DISTINCT [r.signup_date]) AS signup_values,
    bool_or(coalesce(k.email, '') = '' AND coalesce(r.email, '') <> '') AS email_lost,
    bool_or(coalesce(k.phone, '') = '' AND coalesce(r.phone, '') <> '') AS phone_lost
FROM raw_customers r JOIN kept_records k USING (customer_id)
GROUP BY customer_id
HAVING row_count > 1
