SELECT
    layout,
    landing_month,
    count(*) AS row_count,
    count(*) FILTER (days < 0) AS future_rows,
    count(*) FILTER (days > 7) AS late_rows,
    list(days ORDER BY days)[(count(*) * 50 + 99) // 100] AS lag_p50,
    list(days ORDER BY days)[(count(*) * 95 + 99) // 100] AS lag_p95,
    list(days ORDER BY days)[(count(*) * 99 + 99) // 100] AS lag_p99,
    max(days) AS lag_max
FROM (
    SELECT layout, date_trunc('month', landing_day)::DATE AS landing_month, (landing_day - order_day)::INTEGER AS days
    FROM $all_orders
    WHERE order_day IS NOT NULL
)
GROUP BY layout, landing_month
