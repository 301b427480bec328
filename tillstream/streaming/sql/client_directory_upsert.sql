SELECT
    client AS client_id,
    last(name ORDER BY landed_at, file_name, line_no) FILTER (name IS NOT NULL) AS client_name,
    count(DISTINCT name) AS name_count,
    min(landed_at) AS first_seen_at,
    max(landed_at) AS last_seen_at
FROM (SELECT *, upper(trim(client_id, ' ')) AS client, nullif(trim(client_name, ' '), '') AS name FROM orders_v1)
WHERE client <> ''
GROUP BY client
