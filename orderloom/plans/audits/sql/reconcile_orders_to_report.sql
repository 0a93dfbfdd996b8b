WITH orphaned AS (SELECT * FROM facts ANTI JOIN raw_customers USING (customer_id)),
owned AS (SELECT * FROM facts SEMI JOIN raw_customers USING (customer_id)),
inflated AS (SELECT usd FROM facts JOIN raw_customers USING (customer_id))
SELECT
    (SELECT count(*) FROM raw_orders) AS raw_rows,
    (SELECT count(*) FROM raw_orders) - (SELECT count(*) FROM loadable) AS rejected_rows,
    (SELECT count(*) FROM facts) - (SELECT count(*) FROM loadable) AS multiplied_rows,
    (SELECT count(*) FROM facts) AS fact_rows,
    (SELECT count(*) FROM orphaned) AS orphan_rows,
    (SELECT count(*) FROM owned WHERE order_id IS NULL) AS idless_rows,
    (SELECT coalesce(sum(total_orders_placed), 0)::BIGINT FROM lifetime_values) AS reported_orders,
    (SELECT coalesce(sum(usd), 0)::DOUBLE FROM facts) AS fact_usd,
    (SELECT coalesce(sum(usd), 0)::DOUBLE FROM orphaned) AS orphan_usd,
    (
        SELECT coalesce(sum(lifetime_value_usd::DECIMAL(38, 2)), 0)::DOUBLE FROM lifetime_values
    ) AS reported_usd,
    (SELECT coalesce(sum(usd), 0)::DOUBLE FROM inflated) AS inflated_usd
