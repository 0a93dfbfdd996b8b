SELECT order_id, customer_id, order_date, signup_date
FROM facts JOIN dim_customers USING (customer_id)
WHERE order_date < signup_date
