WITH files AS (
    SELECT layout, file_name, count(*) FILTER (trim(line_text, ' ') <> '') AS text_lines
    FROM $landed_lines
    GROUP BY layout, file_name
)
SELECT
    layout,
    file_name,
    CASE
        WHEN file_name[1] IN ('_', '.') THEN 'hidden'
        WHEN text_lines = 0 THEN 'empty'
        WHEN names = own_names THEN 'ok'
        WHEN names = other_names THEN 'other_layout'
        WHEN has_header THEN 'reordered'
        ELSE 'no_header'
    END AS verdict,
    text_lines - (verdict IN ('ok', 'other_layout', 'reordered'))::INTEGER AS data_lines
FROM files LEFT JOIN $file_headers USING (layout, file_name)
