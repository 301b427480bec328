SELECT status, count(order_id) AS order_count, sum(total_amount) AS total_value FROM orders_v2 GROUP BY status
