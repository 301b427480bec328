WITH pauses AS (
    SELECT
        layout,
        lag(landed_at) OVER (PARTITION BY layout ORDER BY landed_at) AS silent_since,
        landed_at AS resumed_at,
        (epoch_us(landed_at) - epoch_us(silent_since)) / 3600e6 AS silent_hours,
        count(*) AS rows_on_resuming
    FROM $all_orders
    GROUP BY layout, landed_at
    QUALIFY silent_since IS NOT NULL
),
usual AS (
    SELECT layout, list(silent_hours ORDER BY silent_hours)[(count(*) + 1) // 2] AS usual_hours
    FROM pauses
    GROUP BY layout
)
SELECT layout, silent_since, resumed_at, silent_hours, usual_hours, rows_on_resuming
FROM pauses JOIN usual USING (layout)
WHERE silent_hours > usual_hours * 3
