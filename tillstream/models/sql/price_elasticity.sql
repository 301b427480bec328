SELECT
    product_id,
    count(*) AS row_count,
    if(min(quantity) = max(quantity), 0, regr_slope(ln(quantity), ln(unit_price))) AS elasticity,
    if(min(quantity) = max(quantity), ln(min(quantity)), regr_intercept(ln(quantity), ln(unit_price))) AS intercept
FROM orders_v2
WHERE product_id IS NOT NULL AND quantity > 0 AND isfinite(unit_price) AND unit_price > 0
GROUP BY product_id
HAVING count(*) >= 20 AND count(DISTINCT unit_price) >= 2
