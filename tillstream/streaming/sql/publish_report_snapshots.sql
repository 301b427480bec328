WITH orders AS (SELECT *, date_trunc('quarter', landing_day)::DATE AS landing_quarter FROM $layout2_orders),
quarters AS (SELECT DISTINCT landing_quarter AS snapshot_quarter FROM orders)
SELECT
    snapshot_quarter,
    product_id,
    product_name,
    sum(quantity)::BIGINT AS total_quantity_sold,
    rank() OVER (PARTITION BY snapshot_quarter ORDER BY sum(quantity) DESC NULLS LAST) AS sales_rank
FROM quarters JOIN orders ON landing_quarter <= snapshot_quarter
GROUP BY snapshot_quarter, product_id, product_name
