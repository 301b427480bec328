-- Every non-blank line with its place among those of its file, and its fields as text and as numbers.
SELECT
    *,
    list_transform(fields, lambda f: if(regexp_full_match(f, '[+-]?\d+'), try_cast(f AS BIGINT), NULL)) AS integers,
    list_transform(
        fields, lambda f: if(regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast(f AS DOUBLE), NULL)
    ) AS doubles
FROM (
    SELECT
        *,
        file_name[1] IN ('_', '.') AS hidden,
        row_number() OVER (PARTITION BY layout, file_name ORDER BY line_no) AS text_no,
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
        ) AS fields
    FROM $landed_lines
    WHERE trim(line_text, ' ') <> ''
)
