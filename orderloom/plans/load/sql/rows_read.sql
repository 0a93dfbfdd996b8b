SELECT
    (SELECT count(*) FROM raw_customers) AS customers_read,
    (SELECT count(*) FROM raw_orders) AS orders_read,
    (SELECT count(*) FROM exchange_rates) AS rates_read
