-- Each product of each basket, with the number of all baskets.
SELECT *, count(DISTINCT basket) OVER () AS baskets
FROM (
    SELECT DISTINCT dense_rank() OVER (ORDER BY client_id, order_day) AS basket, product_id
    FROM $layout2_orders
    WHERE client_id IS NOT NULL AND order_day IS NOT NULL AND product_id IS NOT NULL
)
