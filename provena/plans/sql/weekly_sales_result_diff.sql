-- uses: stage_pos_lines, legacy_report_rebuild
WITH a AS (SELECT week_ending, channel, reconstructed_gross_sales_inr AS gross_sales_inr, reconstructed_units_sold AS units_sold FROM legacy_report_rebuild),
b AS (
  SELECT DATE '2025-01-01' + CAST(7 * floor(date_diff('day', DATE '2025-01-01', business_date) / 7) AS INTEGER) AS week_ending,
         channel,
         CAST(round(sum(CAST(unit_price AS DECIMAL(28,12)) * CAST(qty AS DECIMAL(20,0))), 2) AS DOUBLE) AS gross_sales_inr,
         CAST(sum(qty) AS BIGINT) AS units_sold
  FROM stage_pos_lines GROUP BY ALL
)
SELECT 'raw_only' AS side, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT 'staged_only' AS side, * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
