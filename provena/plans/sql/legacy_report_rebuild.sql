SELECT DATE '2025-01-01' + CAST(7 * floor(date_diff('day', DATE '2025-01-01', ingest_date) / 7) AS INTEGER) AS week_ending,
       channel,
       CAST(round(sum(CAST(unit_price AS DECIMAL(28,12)) * CAST(coalesce(qty, quantity_units) AS DECIMAL(20,0))), 2) AS DOUBLE) AS reconstructed_gross_sales_inr,
       CAST(sum(coalesce(qty, quantity_units)) AS BIGINT) AS reconstructed_units_sold,
       count(DISTINCT basket_id) AS reconstructed_basket_count
FROM pos_lines
GROUP BY ALL
