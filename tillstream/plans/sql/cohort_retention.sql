WITH activity AS (
    SELECT client_id, order_month, min(order_month) OVER (PARTITION BY client_id) AS cohort_month
    FROM $all_orders
    WHERE client_id IS NOT NULL AND order_day IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT client_id) AS cohort_size FROM activity GROUP BY cohort_month)
SELECT
    cohort_month,
    date_diff('month', cohort_month, order_month)::INTEGER AS months_since,
    count(DISTINCT client_id) AS active_clients,
    cohort_size,
    active_clients / cohort_size AS retention
FROM activity JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
