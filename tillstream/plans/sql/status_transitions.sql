WITH moves AS (
    SELECT
        status AS from_status,
        lead(status) OVER (PARTITION BY order_id ORDER BY period_no) AS to_status,
        (epoch_us(valid_to) - epoch_us(valid_from)) / 3600e6 AS took
    FROM $status_periods
)
SELECT
    from_status,
    to_status,
    count(*) AS move_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS move_share,
    avg(took) AS mean_hours,
    list(took ORDER BY took)[(count(*) + 1) // 2] AS median_hours
FROM moves
WHERE to_status IS NOT NULL
GROUP BY from_status, to_status
