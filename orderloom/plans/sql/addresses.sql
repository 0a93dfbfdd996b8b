-- The comparable emails that each customer id holds.
SELECT DISTINCT customer_id, lower(trim(email, ' ')) AS address
FROM raw_customers
WHERE customer_id IS NOT NULL AND contains(email, '@') AND address <> 'unknown@domain.com'
