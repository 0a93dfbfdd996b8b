SELECT count(*) AS rates_defaulted FROM facts WHERE rate IS NULL
