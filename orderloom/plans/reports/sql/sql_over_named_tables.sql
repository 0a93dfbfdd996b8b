SELECT
    status,
    count(*) FILTER (is_raw) AS raw_rows,
    count(*) FILTER (NOT is_raw) AS fact_rows,
    sum(usd)::DOUBLE AS usd_total
FROM (SELECT status, false AS is_raw, usd FROM facts UNION ALL SELECT status, true, NULL FROM raw_orders)
GROUP BY status
