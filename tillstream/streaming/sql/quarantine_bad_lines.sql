SELECT
    layout,
    file_name,
    line_no,
    CASE
        WHEN len(fields) <> 9 THEN 'field_count'
        WHEN fields[1] IS NOT NULL AND order_id IS NULL THEN 'bad_order_id'
        WHEN fields[5] IS NOT NULL AND quantity IS NULL THEN 'bad_quantity'
        WHEN fields[6] IS NOT NULL AND unit_price IS NULL THEN 'bad_price'
        WHEN fields[if(layout = 1, 9, 7)] IS NOT NULL AND total_amount IS NULL THEN 'bad_amount'
    END AS reason,
    line_text
FROM $landed_orders
WHERE reason IS NOT NULL
