-- The facts after the order feed.
SELECT * FROM fct_orders ANTI JOIN order_updates USING (order_id)
UNION ALL
SELECT * FROM changed_facts
