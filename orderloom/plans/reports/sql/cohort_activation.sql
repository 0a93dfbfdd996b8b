SELECT
    strftime(signup_date, '%Y-%m') AS customer_cohort,
    count(*) AS customers,
    count(*) FILTER (wait IS NULL) AS never_ordered,
    count(*) FILTER (wait < 0) AS ordered_before,
    count(*) FILTER (wait BETWEEN 0 AND 7) AS within_7,
    count(*) FILTER (wait BETWEEN 0 AND 30) AS within_30,
    count(*) FILTER (wait BETWEEN 0 AND 90) AS within_90,
    avg(wait) FILTER (wait >= 0) AS mean_wait_days
FROM (
    SELECT signup_date, min(order_day) - signup_date::DATE AS wait
    FROM dim_customers LEFT JOIN facts USING (customer_id)
    WHERE customer_id IS NOT NULL AND signup_date IS NOT NULL
    GROUP BY customer_id, signup_date
)
GROUP BY ALL
