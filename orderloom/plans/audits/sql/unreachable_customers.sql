SELECT * FROM raw_customers WHERE concat(email, phone) = ''
