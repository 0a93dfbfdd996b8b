SELECT customer_id, signup_date, strftime(signup_date, '%Y-%m') AS customer_cohort FROM dim_customers
