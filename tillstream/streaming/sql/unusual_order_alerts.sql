SELECT
    file_name,
    line_no,
    order_id,
    client_id,
    cents::DOUBLE AS total_amount,
    earlier_rows,
    earlier_spent::DOUBLE / earlier_rows AS earlier_mean
FROM (
    SELECT *, count(*) OVER earlier AS earlier_rows, sum(cents) OVER earlier AS earlier_spent
    FROM $layout2_orders
    WHERE client_id IS NOT NULL AND cents IS NOT NULL AND total_amount > 0
    WINDOW earlier AS (
        PARTITION BY client_id ORDER BY landed_at, file_name, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
WHERE earlier_rows >= 5 AND cents * earlier_rows > earlier_spent * 5
