-- uses: stage_pos_lines, fact_sales
WITH lines AS (
  SELECT 'a' AS figure, ingest_date AS day, channel, unit_price, coalesce(qty, quantity_units) AS qty FROM pos_lines
  UNION ALL SELECT 'b', ingest_date, channel, unit_price, qty FROM stage_pos_lines
  UNION ALL SELECT 'c', business_date, channel, unit_price, qty FROM stage_pos_lines
  UNION ALL SELECT 'd', business_date, channel_master, unit_price, qty FROM fact_sales
), totals AS (
  SELECT DATE '2025-01-01' + CAST(floor((day - DATE '2025-01-01') / 7) * 7 AS INTEGER) AS week_start, channel, figure,
         round(sum(CAST(unit_price AS DECIMAL(28,12)) * CAST(qty AS DECIMAL(20,0))), 2) AS gross
  FROM lines GROUP BY ALL
  UNION ALL SELECT week_ending, channel, 'p', CAST(gross_sales_inr AS DECIMAL(28,12)) FROM legacy_weekly_report
), figures AS (
  SELECT week_start, channel, sum(gross) FILTER (figure = 'p') AS p, coalesce(sum(gross) FILTER (figure = 'a'), 0) AS a,
         coalesce(sum(gross) FILTER (figure = 'b'), 0) AS b, coalesce(sum(gross) FILTER (figure = 'c'), 0) AS c, coalesce(sum(gross) FILTER (figure = 'd'), 0) AS d
  FROM totals GROUP BY ALL
)
SELECT week_start, channel, CAST(p AS DOUBLE) AS published_inr, CAST(a - p AS DOUBLE) AS unexplained_inr, CAST(b - a AS DOUBLE) AS repeats_inr,
       CAST(c - b AS DOUBLE) AS booking_day_inr, CAST(d - c AS DOUBLE) AS channel_inr, CAST(d AS DOUBLE) AS gross_sales_inr
FROM figures
