SELECT customer_id, full_name, order_id, usd_amount FROM dim_customers LEFT JOIN facts USING (customer_id)
