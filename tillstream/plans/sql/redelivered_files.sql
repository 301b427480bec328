WITH files AS (
    SELECT file_name, row_number() OVER (ORDER BY min(landed_at), file_name) AS file_no
    FROM orders_v2
    GROUP BY file_name
),
traced AS (
    SELECT *, min(file_no) OVER copies AS first_no, arg_min(file_name, file_no) OVER copies AS first_name
    FROM orders_v2 JOIN files USING (file_name)
    WINDOW copies AS (
        PARTITION BY
            order_id, client_id, product_id, product_name, quantity, unit_price, total_amount, order_date, status
    )
)
SELECT
    file_name,
    count(*) AS row_count,
    count(*) FILTER (first_no < file_no) AS repeated_rows,
    sum(total_amount) FILTER (first_no < file_no) AS repeated_amount,
    arg_min(first_name, first_no) AS first_source,
    repeated_rows = row_count AS is_full_copy
FROM traced
GROUP BY file_name
HAVING repeated_rows > 0
