SELECT
    order_id, client_id, product_id, product_name, quantity, unit_price, total_amount, order_date, status,
    version_count, first_landed_at, landed_at AS updated_at
FROM $current_orders
WHERE layout = 2
