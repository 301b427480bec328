-- The last version of each order, per layout.
SELECT
    *,
    count(*) OVER (PARTITION BY layout, order_id) AS version_count,
    min(landed_at) OVER (PARTITION BY layout, order_id) AS first_landed_at
FROM $order_versions
QUALIFY row_number() OVER (PARTITION BY layout, order_id ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1
