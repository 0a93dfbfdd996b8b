SELECT
    customer_cohort,
    row_number() OVER (
        PARTITION BY customer_cohort ORDER BY lifetime_value_usd DESC, customer_id
    )::INT AS cohort_rank,
    * EXCLUDE (customer_cohort)
FROM lifetime_values
WHERE lifetime_value_usd IS NOT NULL
QUALIFY cohort_rank <= 10
