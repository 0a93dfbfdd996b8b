-- The exchange rates with their dates read and NaN as null.
SELECT currency, read_date(date) AS rate_date, if(isnan(rate_to_usd), NULL, rate_to_usd) AS rate
FROM exchange_rates
