WITH orders AS (
    SELECT
        *,
        count(order_id) OVER (PARTITION BY order_id) = 1 AS id_is_sound,
        coalesce(read_date(order_date), CASE
            WHEN order_date SIMILAR TO '\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4}' AND order_date NOT LIKE '%0000'
            THEN try_strptime(order_date, ['%d.%m.%Y', '%m/%d/%Y'])
        END) AS recovered
    FROM orders_as_read
),
known AS (SELECT customer_id, min(signup_date)::DATE AS signup FROM customer_records GROUP BY ALL),
known_now AS (
    SELECT customer_id, min(signup)::DATE AS signup
    FROM (FROM known UNION ALL SELECT customer_id, signup_date FROM customer_changes WHERE change_type <> 'DELETE')
    GROUP BY ALL
)
SELECT
    order_id, o.customer_id, recovered AS order_date, total_amount, o.currency, status,
    round_even(total_amount * coalesce(q.rate, 1) * 10000, 0) / 10000 AS usd_amount,
    concat_ws(
        ',',
        if(read_date(o.order_date) IS NULL, 'bad_date', NULL),
        if(known.customer_id IS NULL, 'orphan', NULL),
        if(read_date(o.order_date)::DATE < known.signup, 'before_signup', NULL)
    ) AS old_reasons
FROM orders o
JOIN known_now ON o.customer_id = known_now.customer_id
LEFT JOIN known ON o.customer_id = known.customer_id
LEFT JOIN quotes q ON o.currency = q.currency AND recovered = q.rate_date
WHERE old_reasons <> '' AND id_is_sound AND total_amount > 0 AND o.currency <> ''
    AND status IS DISTINCT FROM 'SYSTEM_ERROR' AND recovered::DATE >= coalesce(known_now.signup, recovered::DATE)
