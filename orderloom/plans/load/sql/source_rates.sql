SELECT * REPLACE (if(isnan(rate_to_usd), NULL, rate_to_usd) AS rate_to_usd) FROM exchange_rates
