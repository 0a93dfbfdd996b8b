SELECT
    customer_id,
    changed_at AS erased_at,
    (SELECT count(*) FROM dim_customers d WHERE d.customer_id = c.customer_id) AS dimension_rows,
    (SELECT count(*) FROM facts f WHERE f.customer_id = c.customer_id) AS fact_rows,
    coalesce((SELECT sum(usd) FROM facts f WHERE f.customer_id = c.customer_id), 0)::DOUBLE AS usd_detached
FROM last_customer_changes c
WHERE change_type = 'DELETE'
