SELECT client_id, client_name, sum(total) AS total_spent, count(order_id) AS order_count, avg(total) AS avg_order_value
FROM orders_v1
GROUP BY client_id, client_name
ORDER BY total_spent DESC NULLS LAST
