SELECT
    window_start,
    product_id,
    count(order_id) AS order_count,
    sum(quantity)::BIGINT AS total_quantity,
    sum(cents)::DOUBLE AS product_sales
FROM (SELECT *, date_trunc('week', order_day)::DATE - unnest([0, 7, 14, 21]) AS window_start FROM $layout2_orders)
WHERE order_day IS NOT NULL
GROUP BY window_start, product_id
