WITH days AS (
    SELECT
        client_id,
        order_day,
        count(order_id) AS orders,
        sum(total_amount) AS spent,
        coalesce(order_day - lag(order_day) OVER (PARTITION BY client_id ORDER BY order_day) > 7, true) AS opens
    FROM $layout2_orders
    WHERE client_id IS NOT NULL AND order_day IS NOT NULL
    GROUP BY client_id, order_day
)
SELECT
    client_id,
    min(order_day) AS first_day,
    max(order_day) AS last_day,
    sum(orders)::BIGINT AS order_count,
    sum(spent) AS total_spent
FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY client_id ORDER BY order_day) AS spell FROM days)
GROUP BY client_id, spell
