-- The dimension after the customer feed.
SELECT * FROM dim_customers ANTI JOIN last_customer_changes USING (customer_id)
UNION ALL
SELECT customer_id, full_name, email, phone, signup_date
FROM last_customer_changes
WHERE change_type <> 'DELETE'
