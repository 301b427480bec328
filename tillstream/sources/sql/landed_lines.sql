-- The lines of both landing folders.
SELECT 1 AS layout, file_name, line_no, landed_at, line_text FROM landing_v1
UNION ALL
SELECT 2, file_name, line_no, landed_at, line_text FROM landing_v2
