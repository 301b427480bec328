WITH files AS (
    SELECT layout, file_name, date_trunc('quarter', make_timestamp(epoch_us(min(landed_at))))::DATE AS quarter
    FROM $landed_lines
    WHERE file_name[1] NOT IN ('_', '.')
    GROUP BY layout, file_name
),
batches AS (SELECT DISTINCT layout, quarter AS batch_quarter FROM files),
orders AS (SELECT * FROM $landed_orders JOIN files USING (layout, file_name))
SELECT
    batches.layout,
    batch_quarter,
    count(line_no) AS row_count,
    min(quantity) AS min_quantity,
    max(quantity) AS max_quantity,
    avg(quantity) AS avg_quantity,
    sum(quantity)::BIGINT AS sum_quantity,
    min(total_amount) AS min_amount,
    max(total_amount) AS max_amount,
    avg(total_amount) AS avg_amount,
    sum(total_amount) AS sum_amount
FROM batches LEFT JOIN orders ON batches.layout = orders.layout AND quarter <= batch_quarter
GROUP BY batches.layout, batch_quarter
