SELECT
    order_id, customer_id, order_date, signup_date,
    date_sub('day', read_date(order_date), read_date(signup_date)) AS days_before_signup
FROM raw_orders JOIN raw_customers USING (customer_id)
WHERE order_date < signup_date
