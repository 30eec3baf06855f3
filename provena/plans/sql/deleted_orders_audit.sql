WITH top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_number ORDER BY __seq DESC) AS rn FROM order_cdc) WHERE rn = 1),
live AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_number ORDER BY __seq DESC) AS rn FROM order_cdc WHERE __op IS NULL OR __op <> 'D') WHERE rn = 1),
versions AS (SELECT order_number, count(DISTINCT __seq) AS versions FROM order_cdc WHERE __op IS NULL OR __op <> 'D' GROUP BY 1)
SELECT t.order_number, t.__seq AS deleted_seq, t.extract_date AS deleted_extract_date, l.order_status AS last_status,
       l.source_system, l.order_value_gross, coalesce(v.versions, 0) AS versions
FROM top t LEFT JOIN live l ON l.order_number = t.order_number LEFT JOIN versions v ON v.order_number = t.order_number
WHERE t.__op = 'D'
