-- The runs of one status of each layout 2 order.
SELECT
    order_id,
    (row_number() OVER arrival)::INTEGER AS period_no,
    clean_status AS status,
    landed_at AS valid_from,
    lead(landed_at) OVER arrival AS valid_to
FROM (
    SELECT *
    FROM $order_versions
    WHERE layout = 2 AND clean_status IS NOT NULL
    QUALIFY clean_status IS DISTINCT FROM
        lag(clean_status) OVER (PARTITION BY order_id ORDER BY landed_at, file_name, line_no)
)
WINDOW arrival AS (PARTITION BY order_id ORDER BY landed_at, file_name, line_no)
