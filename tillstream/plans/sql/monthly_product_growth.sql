WITH monthly AS (
    SELECT product_id, order_month, sum(cents)::DOUBLE AS sales
    FROM $layout2_orders
    WHERE product_id IS NOT NULL AND order_day IS NOT NULL AND cents IS NOT NULL
    GROUP BY product_id, order_month
)
SELECT
    m.product_id,
    m.order_month,
    m.sales AS product_sales,
    last_month.sales AS previous_month_sales,
    last_year.sales AS previous_year_sales,
    if(last_month.sales > 0, m.sales / last_month.sales, NULL) AS month_ratio,
    if(last_year.sales > 0, m.sales / last_year.sales, NULL) AS year_ratio
FROM monthly AS m
LEFT JOIN monthly AS last_month
    ON last_month.product_id = m.product_id AND last_month.order_month + INTERVAL 1 MONTH = m.order_month
LEFT JOIN monthly AS last_year
    ON last_year.product_id = m.product_id AND last_year.order_month + INTERVAL 12 MONTH = m.order_month
