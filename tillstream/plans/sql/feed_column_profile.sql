WITH cells AS (
    SELECT
        1 AS layout,
        landed_at,
        unnest([
            'order_id', 'client_id', 'client_name', 'product', 'quantity', 'price', 'order_date', 'status', 'total'
        ]) AS column_name,
        unnest([
            order_id::VARCHAR, client_id, client_name, product, quantity::VARCHAR, if(price = 0, 0, price)::VARCHAR,
            order_date, status, if(total = 0, 0, total)::VARCHAR
        ]) AS cell
    FROM orders_v1
    UNION ALL
    SELECT
        2,
        landed_at,
        unnest([
            'order_id', 'client_id', 'product_id', 'product_name', 'quantity', 'unit_price', 'total_amount',
            'order_date', 'status'
        ]),
        unnest([
            order_id::VARCHAR, client_id, product_id, product_name, quantity::VARCHAR,
            if(unit_price = 0, 0, unit_price)::VARCHAR, if(total_amount = 0, 0, total_amount)::VARCHAR,
            order_date, status
        ])
    FROM orders_v2
)
SELECT
    layout,
    date_trunc('month', make_timestamp(epoch_us(landed_at)))::DATE AS landing_month,
    column_name,
    count(*) AS row_count,
    count(*) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    max(length(cell)::INTEGER) FILTER (
        column_name NOT IN ('order_id', 'quantity', 'price', 'total', 'unit_price', 'total_amount')
    ) AS max_length
FROM cells
GROUP BY layout, landing_month, column_name
