SELECT
    customer_id,
    email,
    phone,
    CASE
        WHEN email = 'unknown@domain.com' THEN 'placeholder'
        WHEN email SIMILAR TO ' *' THEN 'blank'
        WHEN regexp_matches(email, '[[:space:]]') OR email NOT SIMILAR TO '[^@]+@[^@]+\.[^@]+' THEN 'malformed'
    END AS email_issue,
    CASE
        WHEN coalesce(phone, '') = '' THEN 'missing'
        WHEN phone NOT SIMILAR TO '[0-9]*' THEN 'non_ascii'
        WHEN length(phone) NOT BETWEEN 7 AND 15 THEN 'bad_length'
    END AS phone_issue
FROM dim_customers
WHERE coalesce(email_issue, phone_issue) IS NOT NULL
