-- The data lines of the visible files, bound by position to their folder's layout.
SELECT
    layout,
    file_name,
    line_no,
    line_text,
    fields,
    integers[1] AS order_id,
    fields[2] AS client_id,
    if(layout = 1, fields[3], NULL) AS client_name,
    if(layout = 2, fields[3], NULL) AS product_id,
    fields[4] AS product_name,
    try_cast(integers[5] AS INTEGER) AS quantity,
    doubles[6] AS unit_price,
    doubles[if(layout = 1, 9, 7)] AS total_amount,
    fields[if(layout = 1, 7, 8)] AS order_date,
    fields[if(layout = 1, 8, 9)] AS status
FROM $split_lines
WHERE NOT hidden AND text_no > 1
