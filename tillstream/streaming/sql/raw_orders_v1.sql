SELECT
    order_id, client_id, client_name, product_name AS product, quantity, unit_price AS price,
    order_date, status, total_amount AS total
FROM $landed_orders
WHERE layout = 1
