WITH daily AS (
    SELECT product_id, order_day, unit_price
    FROM $layout2_orders
    WHERE product_id IS NOT NULL AND order_day IS NOT NULL AND isfinite(unit_price) AND unit_price > 0
    GROUP BY product_id, order_day, unit_price
    QUALIFY row_number() OVER (PARTITION BY product_id, order_day ORDER BY count(*) DESC, unit_price DESC) = 1
),
islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY product_id ORDER BY order_day)
        - row_number() OVER (PARTITION BY product_id, unit_price ORDER BY order_day) AS island
    FROM daily
)
SELECT
    product_id,
    min(order_day) AS valid_from,
    lead(min(order_day)) OVER (PARTITION BY product_id ORDER BY min(order_day)) AS valid_to,
    unit_price,
    count(*) AS sale_days
FROM islands
GROUP BY product_id, unit_price, island
