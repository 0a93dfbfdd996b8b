WITH runs(run_no, opens, closes) AS (
    VALUES
        (1, TIMESTAMP '-infinity', TIMESTAMP '2025-01-11'),
        (2, TIMESTAMP '2025-01-11', TIMESTAMP '2025-01-21'),
        (3, TIMESTAMP '2025-01-21', TIMESTAMP 'infinity')
),
changes AS (
    SELECT 'customers' AS feed, customer_id AS id, changed_at, update_id, received_at FROM customer_updates
    UNION
    SELECT 'orders', order_id, changed_at, update_id, received_at FROM order_updates
),
stale AS (
    SELECT DISTINCT run_no, own.feed, own.update_id
    FROM runs
    JOIN changes own ON own.received_at >= opens AND own.received_at < closes
    JOIN changes earlier ON earlier.feed = own.feed AND earlier.id = own.id AND earlier.received_at < opens
    WHERE (earlier.changed_at, earlier.update_id) > (own.changed_at, own.update_id)
),
last_of_customer AS (
    FROM runs JOIN customer_changes ON received_at < closes
    QUALIFY row_number() OVER (PARTITION BY run_no, customer_id ORDER BY changed_at DESC, update_id DESC) = 1
),
last_of_order AS (
    FROM runs JOIN order_changes ON received_at < closes AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_no, order_id ORDER BY changed_at DESC, update_id DESC) = 1
),
last_of_rate AS (
    SELECT run_no, currency, read_date(date) AS rate_date, rate_to_usd AS rate
    FROM runs JOIN rate_corrections ON published_at < closes
    WHERE currency <> '' AND rate_date IS NOT NULL AND rate > 0 AND NOT isnan(rate)
    QUALIFY row_number() OVER (
        PARTITION BY run_no, currency, rate_date ORDER BY published_at DESC, correction_id DESC
    ) = 1
),
customers AS (
    FROM (SELECT run_no, customer_id FROM dim_customers, runs) ANTI JOIN last_of_customer USING (run_no, customer_id)
    UNION ALL
    SELECT run_no, customer_id FROM last_of_customer WHERE change_type <> 'DELETE'
),
orders AS (
    FROM (SELECT run_no, loadable.* FROM loadable, runs) ANTI JOIN last_of_order USING (run_no, order_id)
    UNION ALL
    SELECT run_no, order_id, customer_id, read_date(order_date), total_amount, currency, status
    FROM last_of_order
    WHERE change_type <> 'DELETE' AND total_amount > 0
),
rates AS (
    FROM (SELECT run_no, quotes.* FROM quotes, runs) ANTI JOIN last_of_rate USING (run_no, currency, rate_date)
    UNION ALL
    FROM last_of_rate
),
totals AS (
    SELECT
        o.run_no, customer_id, count(*) AS n_rows, count(order_id) AS placed,
        sum((round_even(total_amount * coalesce(rate, 1) * 10000, 0) / 10000)::DECIMAL(38, 4)) AS usd
    FROM orders o
    LEFT JOIN rates q ON o.run_no = q.run_no
        AND o.currency IS NOT DISTINCT FROM q.currency AND order_date IS NOT DISTINCT FROM rate_date
    GROUP BY ALL
),
report AS (FROM totals SEMI JOIN customers USING (run_no, customer_id))
SELECT
    run_no,
    (SELECT count(*) FROM stale WHERE run_no = runs.run_no) AS stale_changes,
    (SELECT count(*) FROM customers WHERE run_no = runs.run_no) AS dimension_rows,
    (SELECT coalesce(sum(n_rows), 0)::BIGINT FROM totals WHERE run_no = runs.run_no) AS fact_rows,
    (SELECT coalesce(sum(usd), 0)::DOUBLE FROM totals WHERE run_no = runs.run_no) AS fact_usd,
    (SELECT coalesce(sum(placed), 0)::BIGINT FROM report WHERE run_no = runs.run_no) AS reported_orders,
    (SELECT coalesce(sum(round(usd, 2)), 0)::DOUBLE FROM report WHERE run_no = runs.run_no) AS reported_usd
FROM runs
