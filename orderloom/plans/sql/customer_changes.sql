-- The customer changes that have an id, cleaned like the dimension.
SELECT * REPLACE (
    coalesce(email, 'unknown@domain.com') AS email,
    regexp_replace(phone, '\P{Nd}', '', 'g') AS phone,
    read_date(signup_date) AS signup_date
)
FROM customer_updates
WHERE customer_id IS NOT NULL
