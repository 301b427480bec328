SELECT product_id, count(*) AS order_count, sum(quantity)::BIGINT AS net_quantity, sum(total_amount) AS net_sales
FROM $current_orders
WHERE layout = 2 AND clean_status = 'completed'
GROUP BY product_id
