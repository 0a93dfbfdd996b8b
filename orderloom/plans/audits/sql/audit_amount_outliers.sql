SELECT
    order_id, customer_id, currency, total_amount, median_amount,
    CASE
        WHEN total_amount > 20 * median_amount THEN 'high'
        WHEN 20 * total_amount < median_amount THEN 'low'
    END AS side
FROM loadable
JOIN (
    SELECT currency, list_sort(list(total_amount))[(count(*) + 1) // 2] AS median_amount
    FROM loadable
    GROUP BY currency
) USING (currency)
WHERE currency <> '' AND side IS NOT NULL
