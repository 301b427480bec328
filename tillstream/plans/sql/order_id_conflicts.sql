SELECT
    order_id,
    count(DISTINCT nullif(lower(trim(client_id, ' ')), '')) AS client_count,
    count(DISTINCT nullif(lower(trim(product_id, ' ')), '')) AS product_count,
    count(*) AS row_count,
    min(landed_at) AS first_landed_at,
    max(landed_at) AS last_landed_at
FROM orders_v2
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING client_count > 1 OR product_count > 1
