SELECT * FROM raw_customers WHERE coalesce(email, '') = ''
