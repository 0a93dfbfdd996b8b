SELECT customer_id, full_name AS name, email, phone FROM raw_customers
