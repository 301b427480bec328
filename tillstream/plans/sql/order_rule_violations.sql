WITH checked AS (
    SELECT
        layout,
        file_name,
        line_no,
        order_id,
        order_id IS NULL AS missing_order_id,
        coalesce(trim(client_id, ' '), '') = '' AS missing_client,
        coalesce(trim(if(layout = 1, product_name, product_id), ' '), '') = '' AS missing_product,
        clean_status IS NULL AS missing_status,
        (quantity > 0) IS NOT TRUE AS bad_quantity,
        (isfinite(unit_price) AND unit_price > 0) IS NOT TRUE AS bad_price,
        (isfinite(total_amount) AND total_amount > 0) IS NOT TRUE AS bad_amount,
        isfinite(unit_price) AND isfinite(total_amount) AND abs(total_amount - quantity * unit_price) > 0.005
            AS amount_mismatch,
        order_day IS NULL AS bad_date
    FROM $all_orders
)
SELECT layout, file_name, line_no, rule_name, order_id
FROM checked UNPIVOT (broken FOR rule_name IN (COLUMNS(* EXCLUDE (layout, file_name, line_no, order_id))))
WHERE broken
