SELECT * FROM customer_records
