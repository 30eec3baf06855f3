-- uses: fact_sales
WITH landed AS (
  SELECT f.channel_master AS channel, f.business_date, p.source_file, count(*) AS landed_rows
  FROM pos_lines p JOIN fact_sales f ON f.txn_id = p.txn_id AND f.txn_line_no = p.txn_line_no
  GROUP BY ALL
), counted AS (
  SELECT channel_master AS channel, business_date, source_file, count(*) AS counted_lines,
         CAST(round(sum(CAST(unit_price AS DECIMAL(28,12)) * CAST(qty AS DECIMAL(20,0))), 2) AS DOUBLE) AS gross
  FROM fact_sales GROUP BY ALL
)
SELECT l.channel, l.business_date, l.source_file, landed_rows, coalesce(counted_lines, 0) AS counted_lines,
       landed_rows - coalesce(counted_lines, 0) AS dropped_rows, coalesce(gross, 0) AS gross_sales_inr
FROM landed l LEFT JOIN counted c
  ON c.channel IS NOT DISTINCT FROM l.channel AND c.business_date IS NOT DISTINCT FROM l.business_date AND c.source_file IS NOT DISTINCT FROM l.source_file
