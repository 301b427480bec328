WITH readings AS (
    SELECT false AS by_header, layout, file_name, product_name, status, quantity, total_amount FROM $landed_orders
    UNION ALL
    SELECT true, folder, file_name, product_name, status, quantity, total_amount FROM $orders_by_header
)
SELECT
    layout AS folder,
    product_name,
    status,
    count(*) FILTER (NOT by_header) AS rows_before,
    count(*) FILTER (NOT by_header AND names <> own_names) AS rows_withdrawn,
    count(*) FILTER (by_header AND names <> own_names) AS rows_added,
    count(*) FILTER (by_header) AS rows_after,
    sum(quantity) FILTER (NOT by_header)::BIGINT AS units_before,
    sum(quantity) FILTER (by_header)::BIGINT AS units_after,
    sum(total_amount) FILTER (NOT by_header AND isfinite(total_amount)) AS sales_before,
    sum(total_amount) FILTER (by_header AND isfinite(total_amount)) AS sales_after
FROM readings JOIN $file_headers USING (layout, file_name)
GROUP BY layout, product_name, status
