WITH sides AS (
    SELECT
        is_new,
        order_id,
        count(*) AS n,
        sum(usd_amount::DECIMAL(38, 4))::DOUBLE AS total,
        list_sort(list((customer_id, order_date, total_amount, currency, status, usd_amount))) AS content,
        list_sort(list(DISTINCT [COLUMNS(* EXCLUDE (is_new, order_id))])) AS "\0"
    FROM (SELECT false AS is_new, * FROM fct_orders UNION ALL SELECT true, * FROM merged_facts)
    GROUP BY is_new, order_id
)
SELECT
    coalesce(a.order_id, b.order_id) AS order_id,
    CASE WHEN a.n IS NULL THEN 'added' WHEN b.n IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    coalesce(a.n, 0) AS old_rows,
    coalesce(b.n, 0) AS new_rows,
    CASE WHEN change_kind = 'changed' THEN concat_ws(
        ',',
        if(a.currency IS DISTINCT FROM b.currency, 'currency', NULL),
        if(a.customer_id IS DISTINCT FROM b.customer_id, 'customer_id', NULL),
        if(a.order_date IS DISTINCT FROM b.order_date, 'order_date', NULL),
        if(a.status IS DISTINCT FROM b.status, 'status', NULL),
        if(a.total_amount IS DISTINCT FROM b.total_amount, 'total_amount', NULL),
        if(a.usd_amount IS DISTINCT FROM b.usd_amount, 'usd_amount', NULL)
    ) END AS changed_columns,
    a.total AS old_usd,
    b.total AS new_usd
FROM (SELECT * FROM sides WHERE NOT is_new) a
FULL JOIN (SELECT * FROM sides WHERE is_new) b ON a.order_id IS NOT DISTINCT FROM b.order_id
WHERE a.content IS DISTINCT FROM b.content
