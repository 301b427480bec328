SELECT
    o.order_month,
    CASE
        WHEN o.order_id IS NULL THEN 'no_id'
        WHEN versions.order_id IS NULL THEN 'repeated'
        WHEN latest.order_id IS NULL THEN 'superseded'
        WHEN o.clean_status IN ('completed', 'pending', 'cancelled') THEN o.clean_status
        ELSE 'other'
    END AS bucket,
    count(*) AS row_count,
    sum(o.total_amount) AS amount
FROM $layout2_orders AS o
LEFT JOIN $order_versions AS versions USING (layout, file_name, line_no)
LEFT JOIN $current_orders AS latest USING (layout, file_name, line_no)
GROUP BY o.order_month, bucket
