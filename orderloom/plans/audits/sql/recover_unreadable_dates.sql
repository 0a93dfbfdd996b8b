WITH texts(table_name, date_text) AS (
    SELECT 'raw_customers', signup_date FROM raw_customers
    UNION ALL
    SELECT 'raw_orders', order_date FROM raw_orders
    UNION ALL
    SELECT 'exchange_rates', date FROM exchange_rates
),
unreadable AS (
    SELECT *, count(*) AS row_count
    FROM texts
    WHERE date_text <> '' AND read_date(date_text) IS NULL
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN date_text SIMILAR TO '\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4}' AND date_text NOT LIKE '%0000'
        THEN try_strptime(date_text, ['%d.%m.%Y', '%m/%d/%Y'])::DATE
    END AS recovered_date,
    CASE
        WHEN recovered_date IS NOT NULL THEN if(contains(date_text, '.'), 'DD.MM.YYYY', 'MM/DD/YYYY')
    END AS matched_format
FROM unreadable
