-- Each order change once, with NaN amounts as null.
SELECT DISTINCT * REPLACE (if(isnan(total_amount), NULL, total_amount) AS total_amount) FROM order_updates
