SELECT product_id, product_name, sum(quantity)::BIGINT AS total_quantity_sold
FROM orders_v2
GROUP BY product_id, product_name
ORDER BY total_quantity_sold DESC NULLS LAST
