SELECT * FROM raw_customers QUALIFY count(customer_id) OVER (PARTITION BY customer_id) >= 2
