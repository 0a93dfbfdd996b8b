SELECT * EXCLUDE (currency) FROM orders_as_read ANTI JOIN raw_customers USING (customer_id)
