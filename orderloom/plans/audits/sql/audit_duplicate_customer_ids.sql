SELECT DISTINCT customer_id, count(*) OVER (PARTITION BY customer_id) AS occurrence_count
FROM raw_customers
QUALIFY occurrence_count >= 2
