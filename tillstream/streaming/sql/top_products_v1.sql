SELECT product, sum(quantity)::BIGINT AS total_quantity_sold
FROM orders_v1
GROUP BY product
ORDER BY total_quantity_sold DESC NULLS LAST
