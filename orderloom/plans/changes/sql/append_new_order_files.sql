WITH judged AS (
    SELECT
        *,
        CASE
            WHEN bad_line IS NOT NULL THEN 'bad'
            WHEN order_id IS NULL OR coalesce(total_amount, 0) <= 0 THEN 'rejected'
            WHEN order_id IN (SELECT order_id FROM facts) THEN 'loaded'
            WHEN line_id > min(line_id) FILTER (total_amount > 0) OVER (PARTITION BY order_id) THEN 'repeated'
            ELSE 'inserted'
        END AS outcome
    FROM order_lines
),
added AS (
    SELECT
        file_name,
        count(*) AS n,
        sum((round_even(total_amount * coalesce(rate, 1) * 10000, 0) / 10000)::DECIMAL(38, 4)) AS total
    FROM judged o
    LEFT JOIN quotes q
        ON o.currency IS NOT DISTINCT FROM q.currency AND read_date(order_date) IS NOT DISTINCT FROM rate_date
    WHERE outcome = 'inserted'
    GROUP BY file_name
)
SELECT
    file_name,
    count(*) FILTER (outcome = 'bad') AS bad_lines,
    count(*) FILTER (outcome = 'rejected') AS rejected,
    count(*) FILTER (outcome = 'loaded') AS already_loaded,
    count(*) FILTER (outcome = 'repeated') AS repeated,
    count(*) FILTER (outcome = 'inserted') AS inserted,
    coalesce(max(n), 0) AS rows_added,
    coalesce(max(total), 0)::DOUBLE AS usd_added
FROM (SELECT DISTINCT file_name FROM order_export_lines)
LEFT JOIN judged USING (file_name)
LEFT JOIN added USING (file_name)
GROUP BY file_name
