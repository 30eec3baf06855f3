SELECT total_rows, duplicate_rows,
       CAST((20000 * duplicate_rows + total_rows) // NULLIF(2 * total_rows, 0) AS DOUBLE) / 100 AS duplicate_pct
FROM (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS total_rows, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicate_rows
      FROM (SELECT count(*) AS n FROM pos_lines GROUP BY txn_id, txn_line_no))
