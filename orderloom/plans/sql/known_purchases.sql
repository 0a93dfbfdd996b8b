-- The dated facts of customers that the shop has a record of.
SELECT * FROM facts SEMI JOIN raw_customers USING (customer_id) WHERE order_day IS NOT NULL
