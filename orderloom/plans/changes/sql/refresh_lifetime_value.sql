WITH refreshed AS (
    SELECT
        customer_id,
        full_name,
        coalesce(placed, 0) AS total_orders_placed,
        round(spent, 2)::DOUBLE AS lifetime_value_usd,
        strftime(signup_date, '%Y-%m') AS customer_cohort
    FROM merged_customers
    LEFT JOIN (
        SELECT customer_id, count(order_id) AS placed, sum(usd_amount::DECIMAL(38, 4)) AS spent
        FROM merged_facts
        GROUP BY ALL
    ) USING (customer_id)
)
SELECT
    r.*,
    p.earlier.lifetime_value_usd AS previous_value_usd,
    CASE
        WHEN p.earlier IS NULL THEN 'new'
        WHEN p.earlier IS NOT DISTINCT FROM r THEN 'same'
        ELSE 'changed'
    END AS row_state
FROM refreshed r
LEFT JOIN (SELECT customer_id, v AS earlier FROM lifetime_values v) p
    ON r.customer_id IS NOT DISTINCT FROM p.customer_id
