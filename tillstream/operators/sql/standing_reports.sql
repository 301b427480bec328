-- The seven reports of each landing folder in one table.
WITH orders AS (SELECT * FROM $landed_orders),
layouts(layout) AS (VALUES (1), (2))
SELECT
    layout, 'sales_by_product' AS report, product_id AS key_id, product_name AS key_name,
    sum(total_amount) AS amount, count(order_id) AS order_count, sum(quantity)::BIGINT AS units,
    if(layout = 2, avg(unit_price), NULL) AS mean_value, NULL::BIGINT AS feed_rows
FROM orders GROUP BY layout, product_id, product_name
UNION ALL
SELECT layout, 'top_products', product_id, product_name, NULL, NULL, sum(quantity)::BIGINT, NULL, NULL
FROM orders GROUP BY layout, product_id, product_name
UNION ALL
SELECT
    layout, 'sales_by_client', client_id, client_name, sum(total_amount), count(order_id), NULL, avg(total_amount), NULL
FROM orders GROUP BY layout, client_id, client_name
UNION ALL
SELECT layout, 'orders_by_status', NULL, status, sum(total_amount), count(order_id), NULL, NULL, NULL
FROM orders GROUP BY layout, status
UNION ALL
SELECT layout, 'total_sales', NULL, NULL, sum(total_amount), count(order_id), NULL, avg(total_amount), NULL
FROM layouts LEFT JOIN orders USING (layout) GROUP BY layout
UNION ALL
SELECT layout, 'raw_orders', NULL, NULL, sum(total_amount), NULL, NULL, NULL, count(line_no)
FROM layouts LEFT JOIN orders USING (layout) GROUP BY layout
UNION ALL
SELECT layout, 'high_value_orders', NULL, NULL, sum(total_amount), NULL, NULL, NULL, count(line_no)
FROM layouts LEFT JOIN (FROM orders WHERE total_amount > 100) USING (layout) GROUP BY layout
