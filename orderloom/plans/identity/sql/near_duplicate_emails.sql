WITH holders AS (SELECT address, min(customer_id) AS holder FROM addresses GROUP BY ALL),
cuts AS (
    SELECT address, holder, left(address, kept) AS head, substr(address, kept + skipped + 1) AS tail
    FROM holders, generate_series(0, length(address)) AS k(kept), (VALUES (0), (1)) AS s(skipped)
    WHERE kept + skipped <= length(address)
)
SELECT DISTINCT a.address AS email_a, b.address AS email_b, a.holder AS customer_a, b.holder AS customer_b
FROM cuts a JOIN cuts b USING (head, tail)
WHERE a.address < b.address
