WITH versions AS (
    SELECT *, lead(landing_day) OVER (PARTITION BY order_id ORDER BY landed_at, file_name, line_no) AS replaced_on
    FROM $order_versions
    WHERE layout = 2
),
days AS (SELECT DISTINCT landing_day FROM $layout2_orders),
waits AS (
    SELECT order_id, cents, landing_day AS since, coalesce(replaced_on, DATE 'infinity') AS replaced_on
    FROM versions
    WHERE clean_status = 'pending'
),
backlog AS (
    SELECT landing_day, count(order_id) AS pending_orders, coalesce(sum(cents), 0) AS worth
    FROM days LEFT JOIN waits ON since <= landing_day AND landing_day < replaced_on
    GROUP BY landing_day
)
SELECT
    landing_day,
    pending_orders - lag(pending_orders, 1, 0) OVER by_day AS order_change,
    pending_orders,
    worth::DOUBLE AS pending_value
FROM backlog
WINDOW by_day AS (ORDER BY landing_day)
