-- The order export lines, each parsed or marked as broken.
WITH split AS (
    SELECT
        *,
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda field: nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
        ) AS f
    FROM order_export_lines
    WHERE line_text NOT IN ('', 'order_id,customer_id,order_date,total_amount,currency,status')
),
judged AS (
    SELECT
        *,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){6}')
        AND (f[1] IS NULL OR (f[1] SIMILAR TO '-?\d+' AND try_cast(f[1] AS BIGINT) IS NOT NULL))
        AND (f[2] IS NULL OR (f[2] SIMILAR TO '-?\d+' AND try_cast(f[2] AS BIGINT) IS NOT NULL))
        AND (f[4] IS NULL OR f[4] SIMILAR TO '-?\d+(\.\d+)?') AS good
    FROM split
)
SELECT
    line_id,
    file_name,
    try_cast(f[1] AS BIGINT) AS order_id,
    try_cast(f[2] AS BIGINT) AS customer_id,
    f[3] AS order_date,
    try_cast(f[4] AS DOUBLE) AS total_amount,
    f[5] AS currency,
    f[6] AS status
FROM judged
WHERE good
UNION ALL BY NAME
SELECT line_id, file_name, line_text AS bad_line FROM judged WHERE NOT good
