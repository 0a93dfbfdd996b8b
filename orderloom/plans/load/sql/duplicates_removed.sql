SELECT (SELECT count(*) FROM raw_customers) - count(*) AS duplicates_removed, count(*) AS customers_kept
FROM kept_records
