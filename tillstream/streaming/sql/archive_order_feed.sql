SELECT
    layout,
    if(
        regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND order_date >= '0001',
        date_trunc('month', try_cast(order_date AS DATE))::DATE,
        NULL
    ) AS order_month,
    count(*) AS row_count,
    count(order_id) AS order_count,
    count(DISTINCT file_name) AS source_files,
    sum(total_amount) AS total_sales
FROM $landed_orders
GROUP BY layout, order_month
