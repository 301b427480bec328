SELECT
    date_trunc('quarter', landing_day)::DATE AS batch_quarter,
    client_id,
    if(row_number() OVER so_far = 1, 'insert', 'update') AS change_kind,
    sum(sum(total_amount)) OVER so_far AS total_spent,
    (sum(count(order_id)) OVER so_far)::BIGINT AS order_count,
    sum(sum(total_amount)) OVER so_far / sum(count(total_amount)) OVER so_far AS avg_order_value
FROM $layout2_orders
GROUP BY batch_quarter, client_id
WINDOW so_far AS (PARTITION BY client_id ORDER BY batch_quarter)
