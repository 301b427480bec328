SELECT sum(total) AS total_sales, count(order_id) AS total_orders, avg(total) AS avg_order_value
FROM orders_v1
