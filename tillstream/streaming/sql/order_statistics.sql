WITH layouts(layout) AS (VALUES (1), (2))
SELECT
    layout,
    min(quantity) AS min_quantity,
    max(quantity) AS max_quantity,
    avg(quantity) AS avg_quantity,
    sum(quantity)::BIGINT AS sum_quantity,
    min(total_amount) AS min_amount,
    max(total_amount) AS max_amount,
    avg(total_amount) AS avg_amount,
    sum(total_amount) AS sum_amount
FROM layouts LEFT JOIN $all_orders USING (layout)
GROUP BY layout
