SELECT order_id, client_id, product_name, total_amount, status FROM orders_v2 WHERE total_amount > 100
