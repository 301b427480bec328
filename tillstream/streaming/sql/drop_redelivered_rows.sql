SELECT DISTINCT order_id, client_id, product_id, product_name, quantity, unit_price, total_amount, order_date, status
FROM orders_v2
