SELECT * FROM raw_customers ANTI JOIN raw_orders USING (customer_id)
