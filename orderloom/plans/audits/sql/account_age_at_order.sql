SELECT
    order_id, customer_id, order_date, signup_date,
    date_sub('day', signup_date, order_date) AS account_age_days
FROM facts JOIN dim_customers USING (customer_id)
