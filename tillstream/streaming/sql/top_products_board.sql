SELECT
    layout,
    row_number() OVER (
        PARTITION BY layout ORDER BY sum(quantity) DESC NULLS LAST, product_id NULLS LAST, product_name NULLS LAST
    )::INTEGER AS place,
    product_id,
    product_name,
    sum(quantity)::BIGINT AS total_quantity_sold
FROM $all_orders
GROUP BY layout, product_id, product_name
QUALIFY place <= 20
