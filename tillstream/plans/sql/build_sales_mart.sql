WITH cleaned AS (
    SELECT
        * REPLACE (
            nullif(upper(trim(client_id, ' ')), '') AS client_id,
            nullif(trim(client_name, ' '), '') AS client_name,
            nullif(regexp_replace(lower(trim(product_name, ' ')), ' +', ' ', 'g'), '') AS product_name
        ),
        if(landing_day < DATE '2024-07-01', 1, 2) AS load_no
    FROM $all_orders
),
clients AS (
    SELECT
        client_id,
        row_number() OVER (ORDER BY min(load_no), client_id) AS client_key,
        last(client_name ORDER BY landed_at, file_name, line_no) FILTER (client_name IS NOT NULL) AS latest_name
    FROM cleaned
    WHERE client_id IS NOT NULL
    GROUP BY client_id
),
products AS (
    SELECT product_name, row_number() OVER (ORDER BY min(load_no), product_name) AS product_key
    FROM cleaned
    WHERE product_name IS NOT NULL
    GROUP BY product_name
),
facts AS (
    SELECT layout, file_name, line_no FROM $current_orders QUALIFY layout = max(layout) OVER (PARTITION BY order_id)
)
SELECT
    order_id,
    layout,
    coalesce(client_key, 0) AS client_key,
    client_id,
    latest_name AS client_name,
    coalesce(product_key, 0) AS product_key,
    product_name,
    order_day,
    quantity,
    total_amount,
    status
FROM facts
JOIN cleaned USING (layout, file_name, line_no)
LEFT JOIN clients USING (client_id)
LEFT JOIN products USING (product_name)
