WITH files AS (
    SELECT file_name, if(min(landed_at) < TIMESTAMPTZ '2024-01-01 00:00:00+00', 1, 2) AS wave
    FROM landing_v2
    GROUP BY file_name
),
orders AS (SELECT * FROM $landed_orders JOIN files USING (file_name) WHERE layout = 2),
runs(run_no) AS (VALUES (1), (2), (3))
SELECT
    run_no,
    count(*) FILTER (wave = run_no) AS new_rows,
    count(wave) AS raw_rows,
    count(*) FILTER (total_amount > 100) AS high_value_rows,
    count(order_id) AS total_orders,
    sum(total_amount) AS total_sales,
    sum(quantity)::BIGINT AS total_quantity,
    count(DISTINCT [product_id, product_name]) FILTER (wave IS NOT NULL) AS product_groups,
    count(DISTINCT [client_id]) FILTER (wave IS NOT NULL) AS client_groups,
    count(DISTINCT [status]) FILTER (wave IS NOT NULL) AS status_groups
FROM runs LEFT JOIN orders ON wave <= run_no
GROUP BY run_no
