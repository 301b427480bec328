SELECT
    v1.order_id,
    v1.file_name AS v1_file_name,
    v1.line_no AS v1_line_no,
    v1.landed_at AS v1_landed_at,
    v2.file_name AS v2_file_name,
    v2.line_no AS v2_line_no,
    v2.landed_at AS v2_landed_at
FROM orders_v1 AS v1
LEFT JOIN orders_v2 AS v2
    ON v1.order_id = v2.order_id
    AND v2.landed_at BETWEEN v1.landed_at - INTERVAL 48 HOUR AND v1.landed_at + INTERVAL 48 HOUR
