SELECT * FROM raw_customers WHERE coalesce(phone, '') = ''
