WITH ranked AS (
    SELECT
        order_month,
        product_id,
        sum(quantity)::BIGINT AS total_quantity_sold,
        rank() OVER (PARTITION BY order_month ORDER BY sum(quantity) DESC) AS sales_rank
    FROM $layout2_orders
    WHERE product_id IS NOT NULL AND quantity IS NOT NULL AND order_day IS NOT NULL
    GROUP BY order_month, product_id
)
SELECT ranked.*, earlier.sales_rank AS previous_rank
FROM ranked
LEFT JOIN ranked AS earlier
    ON earlier.product_id = ranked.product_id AND earlier.order_month + INTERVAL 1 MONTH = ranked.order_month
WHERE ranked.sales_rank <= 10
