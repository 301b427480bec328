SELECT
    order_day,
    CASE WHEN bool_and(in_first) THEN 'kept' WHEN bool_or(in_first) THEN 'restated' ELSE 'added' END AS change_kind,
    count(order_id) AS order_count,
    sum(total_amount) AS total_sales,
    if(bool_or(in_first), count(order_id) FILTER (in_first), NULL) AS previous_count,
    sum(total_amount) FILTER (in_first) AS previous_sales
FROM (SELECT *, landing_day < DATE '2024-07-01' AS in_first FROM $layout2_orders)
WHERE order_day IS NOT NULL
GROUP BY order_day
