-- The raw orders with NaN amounts as null.
SELECT * REPLACE (if(isnan(total_amount), NULL, total_amount) AS total_amount) FROM raw_orders
