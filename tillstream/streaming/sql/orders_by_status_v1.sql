SELECT status, count(order_id) AS order_count, sum(total) AS total_value FROM orders_v1 GROUP BY status
