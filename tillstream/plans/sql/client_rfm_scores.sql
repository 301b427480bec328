WITH clients AS (
    SELECT
        client_id,
        (DATE '2025-01-01' - max(order_day))::INTEGER AS recency_days,
        count(DISTINCT order_day) AS order_days,
        sum(cents) AS spent,
        count(*) OVER () AS everyone
    FROM $layout2_orders
    WHERE client_id IS NOT NULL AND cents IS NOT NULL AND order_day < DATE '2025-01-01'
    GROUP BY client_id
)
SELECT
    client_id,
    recency_days,
    order_days,
    spent::DOUBLE AS total_spent,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // everyone)::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY order_days) - 1) // everyone)::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // everyone)::INTEGER AS m_score
FROM clients
