SELECT
    customer_id,
    recency_days,
    frequency,
    spent::DOUBLE AS monetary_usd,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT
        customer_id,
        DATE '2025-01-01' - max(order_day) AS recency_days,
        count(*) AS frequency,
        sum(usd) AS spent
    FROM known_purchases
    WHERE order_day < DATE '2025-01-01'
    GROUP BY customer_id
)
