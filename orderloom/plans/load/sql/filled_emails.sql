SELECT customer_id, email, coalesce(email, 'unknown@domain.com') AS stored_email FROM raw_customers
