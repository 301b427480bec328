WITH items AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS with_product FROM $basket_items)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS basket_count,
    count(*) / a.with_product AS confidence_a_b,
    count(*) / b.with_product AS confidence_b_a,
    count(*) * a.baskets / (a.with_product * b.with_product) AS lift
FROM items AS a JOIN items AS b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.with_product, b.with_product, a.baskets
HAVING count(*) >= 3 AND count(*) * 10000 >= a.baskets
