SELECT
    product_id,
    product_name,
    sum(total_amount) AS product_sales,
    sum(quantity)::BIGINT AS total_quantity,
    count(order_id) AS order_count,
    avg(unit_price) AS avg_unit_price
FROM orders_v2
GROUP BY product_id, product_name
ORDER BY product_sales DESC NULLS LAST
