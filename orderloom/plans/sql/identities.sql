-- Each customer id with the smallest id that it can reach over shared contacts.
WITH RECURSIVE held AS (
    SELECT customer_id, address AS contact FROM addresses
    UNION
    SELECT customer_id, regexp_replace(phone, '\P{Nd}', '', 'g') AS contact
    FROM raw_customers
    WHERE customer_id IS NOT NULL AND length(contact) >= 7
),
personal AS (SELECT * FROM held QUALIFY count(*) OVER (PARTITION BY contact) <= 20),
links AS (
    SELECT a.customer_id AS near, b.customer_id AS far FROM personal a JOIN personal b USING (contact)
),
reachable(customer_id, other) AS (
    SELECT customer_id, customer_id FROM raw_customers WHERE customer_id IS NOT NULL
    UNION
    SELECT customer_id, far FROM reachable JOIN links ON other = near
)
SELECT customer_id, min(other) AS identity_id FROM reachable GROUP BY ALL
