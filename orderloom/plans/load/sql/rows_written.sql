SELECT
    (SELECT count(*) FROM dim_customers) AS customers_written,
    (SELECT count(*) FROM facts) AS orders_written
