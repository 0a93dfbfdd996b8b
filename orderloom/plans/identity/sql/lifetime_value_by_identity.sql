SELECT
    identity_id,
    count(DISTINCT customer_id) AS accounts,
    first(customer_id ORDER BY signup_date DESC NULLS LAST, customer_id) AS current_customer_id,
    first(full_name ORDER BY signup_date DESC NULLS LAST, customer_id) AS full_name,
    count(order_id) AS total_orders_placed,
    round(sum(usd), 2)::DOUBLE AS lifetime_value_usd,
    strftime(min(signup_date), '%Y-%m') AS first_cohort
FROM identities JOIN dim_customers USING (customer_id) LEFT JOIN facts USING (customer_id)
GROUP BY identity_id
