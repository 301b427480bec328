WITH steps AS (
    SELECT
        lag(order_id) OVER (ORDER BY order_id) AS previous,
        order_id,
        lag(min(landed_at)) OVER (ORDER BY order_id) AS landed_before,
        min(landed_at) AS landed_after
    FROM $all_orders
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT previous + 1 AS gap_start, order_id - 1 AS gap_end, landed_before, landed_after
FROM steps
WHERE previous + 1 < order_id
