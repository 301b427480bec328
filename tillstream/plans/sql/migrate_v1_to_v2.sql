WITH orders AS (
    SELECT *, nullif(regexp_replace(lower(trim(product_name, ' ')), ' +', ' ', 'g'), '') AS name FROM $all_orders
),
catalogue AS (
    SELECT name, product_id
    FROM orders
    WHERE product_id IS NOT NULL
    GROUP BY name, product_id
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, product_id) = 1
)
SELECT
    file_name, line_no, order_id, client_id, catalogue.product_id, product_name,
    quantity, unit_price, total_amount, order_date, status
FROM orders LEFT JOIN catalogue USING (name)
WHERE layout = 1
