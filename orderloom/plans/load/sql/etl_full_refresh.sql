SELECT
    (SELECT count(*) FROM raw_customers) AS customers_read,
    (SELECT count(*) FROM raw_orders) AS orders_read,
    (SELECT count(*) FROM exchange_rates) AS rates_read,
    (SELECT count(*) FROM raw_customers) - (SELECT count(*) FROM kept_records) AS duplicates_removed,
    (SELECT count(*) FROM kept_records WHERE email IS NULL) AS emails_filled,
    (SELECT count(*) FROM raw_orders) - (SELECT count(*) FROM loadable) AS orders_rejected,
    (SELECT count(*) FROM loadable) AS orders_kept,
    (SELECT count(*) FROM facts WHERE rate IS NULL) AS rates_defaulted,
    (SELECT count(*) FROM kept_records) AS customers_written,
    (SELECT count(*) FROM facts) AS orders_written
