SELECT
    CASE grouping(product_id, client_id, status)
        WHEN 7 THEN 'total' WHEN 6 THEN 'status' WHEN 5 THEN 'client' WHEN 3 THEN 'product' ELSE 'product_status'
    END AS grain,
    product_id,
    client_id,
    status,
    count(order_id) AS order_count,
    sum(quantity)::BIGINT AS total_quantity,
    sum(total_amount) AS total_sales
FROM orders_v2
GROUP BY GROUPING SETS ((), (status), (product_id), (client_id), (product_id, status))
