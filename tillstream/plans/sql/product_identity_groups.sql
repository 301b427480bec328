WITH RECURSIVE named AS (
    SELECT
        upper(trim(product_id, ' ')) AS id,
        nullif(regexp_replace(lower(trim(product_name, ' ')), ' +', ' ', 'g'), '') AS name,
        sum(total_amount) AS sales
    FROM orders_v2
    WHERE trim(product_id, ' ') <> ''
    GROUP BY id, name
),
links AS (SELECT DISTINCT a.id AS one, b.id AS other FROM named AS a JOIN named AS b USING (name)),
reaches(id, reached) AS (
    SELECT id, id FROM named
    UNION
    SELECT id, other FROM reaches JOIN links ON reached = one
),
products AS (
    SELECT *
    FROM (SELECT id, min(reached) AS group_id FROM reaches GROUP BY id)
    JOIN (SELECT id, sum(sales) AS sales FROM named GROUP BY id) USING (id)
)
SELECT
    id AS product_id,
    group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size,
    sum(sales) OVER (PARTITION BY group_id) AS group_sales
FROM products
