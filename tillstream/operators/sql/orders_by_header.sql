-- The data lines of the visible files, bound by each file's own header.
SELECT
    layout AS folder,
    file_name,
    line_no,
    integers[list_position(bound, 'order_id')] AS order_id,
    fields[list_position(bound, 'client_id')] AS client_id,
    fields[list_position(bound, 'client_name')] AS client_name,
    fields[list_position(bound, 'product_id')] AS product_id,
    fields[coalesce(list_position(bound, 'product_name'), list_position(bound, 'product'))] AS product_name,
    try_cast(integers[list_position(bound, 'quantity')] AS INTEGER) AS quantity,
    doubles[coalesce(list_position(bound, 'unit_price'), list_position(bound, 'price'))] AS unit_price,
    doubles[coalesce(list_position(bound, 'total_amount'), list_position(bound, 'total'))] AS total_amount,
    fields[list_position(bound, 'order_date')] AS order_date,
    fields[list_position(bound, 'status')] AS status
FROM (
    SELECT *, if(has_header, names, own_names) AS bound
    FROM $split_lines JOIN $file_headers USING (layout, file_name)
)
WHERE NOT hidden AND (text_no > 1 OR NOT has_header)
