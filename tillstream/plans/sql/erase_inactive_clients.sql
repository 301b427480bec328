WITH judged AS (
    SELECT
        *,
        if(client IS NULL, landing_day, max(landing_day) OVER (PARTITION BY client)) < DATE '2024-01-01' AS erased
    FROM (SELECT *, nullif(upper(trim(client_id, ' ')), '') AS client FROM $all_orders)
)
SELECT
    layout, file_name, line_no, landed_at, order_id,
    if(erased, NULL, client_id) AS client_id,
    if(erased, NULL, client_name) AS client_name,
    product_id, product_name, quantity, unit_price, total_amount, order_date, status, erased
FROM judged
