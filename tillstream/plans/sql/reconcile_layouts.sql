WITH latest AS (SELECT * FROM $current_orders),
compared AS (
    SELECT
        order_id,
        v1.layout IS NOT NULL AS in_v1,
        v2.layout IS NOT NULL AS in_v2,
        concat_ws(
            ',',
            if(v1.client_id IS DISTINCT FROM v2.client_id, 'client_id', NULL),
            if(v1.product_name IS DISTINCT FROM v2.product_name, 'product_name', NULL),
            if(v1.quantity IS DISTINCT FROM v2.quantity, 'quantity', NULL),
            if(v1.unit_price IS DISTINCT FROM v2.unit_price, 'unit_price', NULL),
            if(v1.total_amount IS DISTINCT FROM v2.total_amount, 'total_amount', NULL),
            if(v1.order_date IS DISTINCT FROM v2.order_date, 'order_date', NULL),
            if(v1.status IS DISTINCT FROM v2.status, 'status', NULL)
        ) AS unequal,
        v1.total_amount AS amount_v1,
        v2.total_amount AS amount_v2
    FROM (FROM latest WHERE layout = 1) AS v1 FULL JOIN (FROM latest WHERE layout = 2) AS v2 USING (order_id)
)
SELECT
    order_id,
    CASE WHEN NOT in_v2 THEN 'only_v1' WHEN NOT in_v1 THEN 'only_v2' WHEN unequal = '' THEN 'same' ELSE 'different' END
        AS outcome,
    if(outcome = 'different', unequal, NULL) AS differing_fields,
    amount_v1,
    amount_v2
FROM compared
