WITH names AS (
    SELECT client_id, landed_at, last(client_name ORDER BY file_name, line_no) AS client_name
    FROM orders_v1
    WHERE client_name IS NOT NULL
    GROUP BY client_id, landed_at
)
SELECT file_name, line_no, order_id, o.client_id, client_name, product_name, total_amount, status
FROM orders_v2 AS o ASOF LEFT JOIN names ON o.client_id = names.client_id AND o.landed_at >= names.landed_at
WHERE total_amount > 100
