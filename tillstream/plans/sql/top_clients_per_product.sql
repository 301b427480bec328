SELECT
    product_id, place, client_id, spent::DOUBLE AS total_spent, if(revenue > 0, spent / revenue, NULL) AS revenue_share
FROM (
    SELECT
        product_id,
        client_id,
        sum(cents) AS spent,
        sum(sum(cents)) OVER (PARTITION BY product_id) AS revenue,
        row_number() OVER (PARTITION BY product_id ORDER BY sum(cents) DESC, client_id)::INTEGER AS place
    FROM $layout2_orders
    WHERE product_id IS NOT NULL AND client_id IS NOT NULL AND cents IS NOT NULL
    GROUP BY product_id, client_id
)
WHERE place <= 3
