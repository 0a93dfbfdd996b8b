SELECT
    customer_id,
    lifetime_value_usd,
    row_number() OVER by_value AS value_rank,
    ceil(10 * value_rank / count(*) OVER ())::INT AS decile,
    (sum(cents) OVER by_value)::DOUBLE / (sum(cents) OVER ())::DOUBLE AS cumulative_share
FROM (SELECT *, lifetime_value_usd::DECIMAL(38, 2) AS cents FROM lifetime_values)
WHERE lifetime_value_usd > 0
WINDOW by_value AS (ORDER BY lifetime_value_usd DESC, customer_id)
