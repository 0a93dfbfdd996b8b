WITH days AS (
    SELECT
        read_date(order_date)::DATE AS order_day,
        count(*) AS order_rows,
        count(*) FILTER (
            coalesce(currency, '') = '' OR coalesce(total_amount, 0) <= 0 OR status = 'SYSTEM_ERROR'
        ) AS defect_rows
    FROM orders_as_read
    GROUP BY ALL
),
compared AS (
    SELECT
        d.*,
        coalesce(sum(b.order_rows), 0)::BIGINT AS baseline_rows,
        coalesce(sum(b.defect_rows), 0)::BIGINT AS baseline_defects
    FROM days d LEFT JOIN days b ON b.order_day BETWEEN d.order_day - 28 AND d.order_day - 1
    GROUP BY ALL
)
SELECT *, defect_rows >= 5 AND defect_rows * baseline_rows > 3 * baseline_defects * order_rows AS alert
FROM compared
