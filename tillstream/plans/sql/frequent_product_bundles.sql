WITH items AS (SELECT * FROM $basket_items),
pairs AS (
    SELECT a.basket, a.baskets, a.product_id AS product_a, b.product_id AS product_b
    FROM items AS a JOIN items AS b ON a.basket = b.basket AND a.product_id < b.product_id
    QUALIFY count(*) OVER (PARTITION BY product_a, product_b) * 1000 >= greatest(3000, a.baskets)
),
triples AS (
    SELECT pairs.*, product_id AS product_c
    FROM pairs JOIN items ON pairs.basket = items.basket AND product_b < product_id
    QUALIFY count(*) OVER (PARTITION BY product_a, product_b, product_c) * 1000 >= greatest(3000, pairs.baskets)
),
bundles AS (
    SELECT *, NULL AS product_d FROM triples
    UNION ALL
    SELECT triples.*, product_id FROM triples JOIN items ON triples.basket = items.basket AND product_c < product_id
)
SELECT product_a, product_b, product_c, product_d, count(*) AS basket_count, count(*) / baskets AS support
FROM bundles
GROUP BY product_a, product_b, product_c, product_d, baskets
HAVING count(*) * 1000 >= greatest(3000, baskets)
