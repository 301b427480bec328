-- The names in each file's first non-blank line, next to those of its folder's layout and of the other one.
SELECT
    *,
    list_sort(names) IN (list_sort(own_names), list_sort(other_names)) AS has_header
FROM (
    SELECT
        layout,
        file_name,
        list_transform(
            regexp_extract_all(regexp_replace(line_text, '^\x{FEFF}', '') || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda f: lower(trim(if(f LIKE '"%"', f[2:-2], f), ' '))
        ) AS names,
        [
            'order_id,client_id,client_name,product,quantity,price,order_date,status,total',
            'order_id,client_id,product_id,product_name,quantity,unit_price,total_amount,order_date,status'
        ] AS headers,
        string_split(headers[layout], ',') AS own_names,
        string_split(headers[3 - layout], ',') AS other_names
    FROM $split_lines
    WHERE text_no = 1
)
