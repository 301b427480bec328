WITH priced AS (SELECT * FROM orders_v2 WHERE product_id IS NOT NULL AND isfinite(unit_price)),
medians AS (
    SELECT product_id, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM priced
    GROUP BY product_id
    HAVING count(*) >= 5 AND median_price > 0
)
SELECT
    file_name, line_no, order_id, product_id, unit_price, median_price,
    if(unit_price > median_price, 'high', 'low') AS direction
FROM priced JOIN medians USING (product_id)
WHERE unit_price > median_price * 4 OR unit_price < median_price / 4
