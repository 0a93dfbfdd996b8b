-- Every raw customer row with its signup date read.
SELECT customer_id, full_name, email, phone, read_date(signup_date) AS signup_date
FROM raw_customers
