SELECT customer_id, phone, regexp_replace(phone, '\P{Nd}', '', 'g') AS digits FROM raw_customers
