-- Both typed feeds under the common names, with the valid order day, the UTC landing day and exact cents.
SELECT
    *,
    if(
        regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND order_date >= '0001', try_cast(order_date AS DATE), NULL
    ) AS order_day,
    date_trunc('month', order_day)::DATE AS order_month,
    make_timestamp(epoch_us(landed_at))::DATE AS landing_day,
    try_cast(total_amount::VARCHAR AS DECIMAL(26, 2)) AS cents,
    nullif(lower(trim(status, ' ')), '') AS clean_status
FROM (
    SELECT 1 AS layout, * RENAME (product AS product_name, price AS unit_price, total AS total_amount) FROM orders_v1
    UNION ALL BY NAME
    SELECT 2 AS layout, * FROM orders_v2
)
