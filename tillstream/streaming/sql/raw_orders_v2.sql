SELECT order_id, client_id, product_id, product_name, quantity, unit_price, total_amount, order_date, status
FROM $landed_orders
WHERE layout = 2
