WITH files AS (SELECT layout AS folder, file_name, min(landed_at) AS since FROM $landed_lines GROUP BY ALL),
placed AS (
    SELECT
        *,
        row_number() OVER (ORDER BY since, folder, file_name, line_no) AS place,
        if(
            regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND order_date >= '0001', try_cast(order_date AS DATE), NULL
        ) AS order_day,
        order_id IS NULL OR order_day IS NULL OR NOT coalesce(isfinite(total_amount), false) AS rejected
    FROM $orders_by_header JOIN files USING (folder, file_name)
),
marked AS (
    SELECT *, place > min(place) OVER copies AS repeated
    FROM placed
    WINDOW copies AS (
        PARTITION BY
            order_id, client_id, client_name, product_id, product_name,
            quantity, unit_price, total_amount, order_date, status
    )
),
classed AS (
    SELECT
        *,
        CASE
            WHEN rejected THEN 'rejected'
            WHEN repeated THEN 'repeated'
            WHEN place < max(if(rejected OR repeated, NULL, place)) OVER (PARTITION BY order_id) THEN 'superseded'
            WHEN lower(trim(status, ' ')) = 'completed' THEN 'net'
            ELSE 'open'
        END AS class
    FROM marked
)
SELECT
    order_day,
    count(*) AS raw_rows,
    count(*) FILTER (class = 'rejected') AS rejected_rows,
    count(*) FILTER (class = 'repeated') AS repeated_rows,
    count(*) FILTER (class = 'superseded') AS superseded_rows,
    count(*) FILTER (class IN ('net', 'open')) AS current_rows,
    count(*) FILTER (class = 'net') AS net_orders,
    coalesce(sum(quantity) FILTER (class = 'net'), 0)::BIGINT AS net_quantity,
    coalesce(sum(total_amount) FILTER (class = 'net'), 0) AS net_sales
FROM classed
GROUP BY order_day
