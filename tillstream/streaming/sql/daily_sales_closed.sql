WITH orders AS (SELECT * FROM $layout2_orders)
SELECT
    order_day, count(order_id) AS order_count, sum(quantity)::BIGINT AS total_quantity, sum(total_amount) AS total_sales
FROM orders
WHERE landing_day - order_day BETWEEN 0 AND 7 AND (SELECT max(landing_day) FROM orders) - order_day > 7
GROUP BY order_day
