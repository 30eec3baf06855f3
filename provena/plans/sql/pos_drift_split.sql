SELECT ingest_date < DATE '2025-10-01' AS pre_drift, count(*) AS row_count, count(qty) AS rows_with_qty,
       count(quantity_units) AS rows_with_quantity_units
FROM pos_lines GROUP BY ALL
