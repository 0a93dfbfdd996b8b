WITH active AS (
    SELECT customer_id, first_day, list(first_day) OVER (PARTITION BY customer_id) AS months
    FROM (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS first_day FROM known_purchases)
)
SELECT
    strftime(first_day, '%Y-%m') AS order_month,
    count(*) AS active_customers,
    count(*) FILTER (first_day = list_min(months)) AS new_customers,
    count(*) FILTER (list_contains(months, first_day - INTERVAL 1 MONTH)) AS retained_customers,
    active_customers - new_customers - retained_customers AS returned_customers,
    count(*) FILTER (NOT list_contains(months, first_day + INTERVAL 1 MONTH)) AS lapsing_customers
FROM active
GROUP BY first_day
