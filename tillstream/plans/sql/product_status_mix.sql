SELECT
    product_id,
    count(*) FILTER (clean_status = 'completed') AS completed_orders,
    count(*) FILTER (clean_status = 'pending') AS pending_orders,
    count(*) FILTER (clean_status = 'cancelled') AS cancelled_orders,
    count(*) - completed_orders - pending_orders - cancelled_orders AS other_orders,
    cancelled_orders / count(*) AS cancel_rate,
    coalesce(sum(total_amount) FILTER (clean_status = 'cancelled' AND isfinite(total_amount)), 0) AS cancelled_value
FROM $current_orders
WHERE layout = 2
GROUP BY product_id
