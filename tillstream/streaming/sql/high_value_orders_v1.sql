SELECT order_id, client_name, product, total, status FROM orders_v1 WHERE total > 100
