-- The rows of the lifetime value report.
SELECT
    customer_id,
    full_name,
    coalesce(placed, 0) AS total_orders_placed,
    round(spent, 2)::DOUBLE AS lifetime_value_usd,
    strftime(signup_date, '%Y-%m') AS customer_cohort
FROM dim_customers
LEFT JOIN (
    SELECT customer_id, count(order_id) AS placed, sum(usd) AS spent FROM facts GROUP BY ALL
) USING (customer_id)
