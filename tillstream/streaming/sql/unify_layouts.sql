SELECT
    layout, file_name, line_no, landed_at, order_id, client_id, client_name, product_id, product_name,
    quantity, unit_price, total_amount, order_date, status
FROM $all_orders
