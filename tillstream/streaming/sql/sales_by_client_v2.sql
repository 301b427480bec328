SELECT client_id, sum(total_amount) AS total_spent, count(order_id) AS order_count, avg(total_amount) AS avg_order_value
FROM orders_v2
GROUP BY client_id
ORDER BY total_spent DESC NULLS LAST
