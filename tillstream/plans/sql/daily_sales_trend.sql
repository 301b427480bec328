WITH days AS (
    SELECT order_day, order_month, sum(total_amount) AS day_sales
    FROM $all_orders AS o
    WHERE order_day IS NOT NULL
        AND isfinite(total_amount)
        AND (layout = 2 OR NOT EXISTS (FROM orders_v2 WHERE orders_v2.order_id = o.order_id))
    GROUP BY order_day, order_month
)
SELECT
    order_day,
    day_sales,
    sum(day_sales) OVER (ORDER BY order_day RANGE INTERVAL 6 DAY PRECEDING) / 7 AS mean_7_days,
    sum(day_sales) OVER (PARTITION BY order_month ORDER BY order_day) AS month_to_date,
    sum(day_sales) OVER (ORDER BY order_day) AS running_total
FROM days
