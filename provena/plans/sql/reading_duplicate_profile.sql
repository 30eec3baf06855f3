SELECT total_rows, distinct_rows, total_rows - distinct_rows AS repeated_rows,
       CAST((20000 * (total_rows - distinct_rows) + total_rows) // NULLIF(2 * total_rows, 0) AS DOUBLE) / 100 AS repeated_pct
FROM (SELECT (SELECT count(*) FROM reefer_readings) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM reefer_readings)) AS distinct_rows)
