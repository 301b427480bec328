WITH ranked AS (
    SELECT
        product_id,
        sum(cents) AS sales,
        row_number() OVER best_first AS place,
        sum(sum(cents)) OVER best_first AS so_far,
        sum(sum(cents)) OVER () AS total
    FROM $layout2_orders
    WHERE product_id IS NOT NULL
    GROUP BY product_id
    HAVING sum(cents) > 0
    WINDOW best_first AS (ORDER BY sum(cents) DESC, product_id)
)
SELECT
    product_id,
    sales::DOUBLE AS product_sales,
    place,
    so_far / total AS cumulative_share,
    CASE
        WHEN (so_far - sales) * 100 < total * 80 THEN 'A'
        WHEN (so_far - sales) * 100 < total * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
