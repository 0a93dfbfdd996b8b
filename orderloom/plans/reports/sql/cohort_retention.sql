WITH members AS (
    SELECT
        customer_id,
        signup_date,
        strftime(signup_date, '%Y-%m') AS customer_cohort,
        count(*) OVER (PARTITION BY customer_cohort) AS cohort_size
    FROM dim_customers
    WHERE customer_id IS NOT NULL AND signup_date IS NOT NULL
),
activity AS (
    SELECT *, date_diff('month', signup_date, order_date)::INT AS month_offset
    FROM members JOIN facts USING (customer_id)
)
SELECT
    customer_cohort,
    month_offset,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention,
    sum(usd)::DOUBLE AS usd_total,
    (sum(sum(usd)) OVER (PARTITION BY customer_cohort ORDER BY month_offset))::DOUBLE / cohort_size
        AS cumulative_usd_per_customer
FROM activity
WHERE month_offset >= 0
GROUP BY customer_cohort, month_offset, cohort_size
