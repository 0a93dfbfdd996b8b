SELECT email, count(*) AS occurrence_count
FROM raw_customers
WHERE email <> ''
GROUP BY ALL
HAVING occurrence_count >= 2
