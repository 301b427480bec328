SELECT sum(total_amount) AS total_sales, count(order_id) AS total_orders, avg(total_amount) AS avg_order_value
FROM orders_v2
