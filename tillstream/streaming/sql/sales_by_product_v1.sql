SELECT product, sum(total) AS product_sales, sum(quantity)::BIGINT AS total_quantity, count(order_id) AS order_count
FROM orders_v1
GROUP BY product
ORDER BY product_sales DESC NULLS LAST
