SELECT
    customer_cohort,
    count(*) AS customers,
    count(lifetime_value_usd) AS buyers,
    sum(total_orders_placed)::BIGINT AS total_orders,
    coalesce(sum(lifetime_value_usd::DECIMAL(38, 2)), 0)::DOUBLE AS total_usd,
    total_usd / customers AS usd_per_customer,
    median(lifetime_value_usd) AS median_buyer_usd
FROM lifetime_values
GROUP BY customer_cohort
