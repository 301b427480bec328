WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at, file_name, line_no) AS version_no
    FROM $order_versions
    WHERE layout = 2
),
compared AS (
    SELECT
        b.order_id,
        b.file_name,
        b.line_no,
        b.landed_at AS corrected_at,
        b.cents - a.cents AS change,
        unnest(['client_id', 'product_id', 'product_name', 'order_date', 'quantity', 'unit_price', 'total_amount']) AS field,
        unnest([a.client_id, a.product_id, a.product_name, a.order_date]) AS old_text,
        unnest([b.client_id, b.product_id, b.product_name, b.order_date]) AS new_text,
        unnest([NULL, NULL, NULL, NULL, a.quantity, a.unit_price, a.total_amount]) AS old_number,
        unnest([NULL, NULL, NULL, NULL, b.quantity, b.unit_price, b.total_amount]) AS new_number
    FROM versions AS a JOIN versions AS b ON a.order_id = b.order_id AND a.version_no + 1 = b.version_no
)
SELECT * EXCLUDE (change), if(field = 'total_amount', change::DOUBLE, NULL) AS amount_change
FROM compared
WHERE old_text IS DISTINCT FROM new_text OR old_number IS DISTINCT FROM new_number
