-- The first arrival of each distinct row that has an order id, per layout.
SELECT *
FROM $all_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY
        layout, order_id, client_id, client_name, product_id, product_name,
        quantity, unit_price, total_amount, order_date, status
    ORDER BY landed_at, file_name, line_no
) = 1
