SELECT
    count(*) AS total_customers,
    nullif(count(*), 0) - count(nullif(email, '')) AS null_email_count,
    nullif(count(*), 0) - count(nullif(phone, '')) AS null_phone_count,
    nullif(count(*), 0) - count(nullif(full_name, '')) AS null_name_count,
    nullif(count(*), 0) - count(nullif(signup_date, '')) AS null_signup_date_count
FROM raw_customers
