SELECT order_id, pending_since, due_at
FROM (
    SELECT
        order_id,
        min(landed_at) FILTER (clean_status = 'pending') AS pending_since,
        pending_since + INTERVAL 336 HOUR AS due_at,
        min(landed_at) FILTER (clean_status IN ('completed', 'cancelled')) AS settled_at
    FROM $layout2_orders
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
WHERE due_at < (SELECT max(landed_at) FROM orders_v2) AND (settled_at IS NULL OR settled_at > due_at)
