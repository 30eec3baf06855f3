-- uses: fact_sales, outlet_history_versions
WITH cur AS (SELECT outlet_code, channel FROM outlet_history_versions WHERE is_current),
l AS (
  SELECT CAST(date_trunc('month', f.business_date) AS DATE) AS month, f.channel_master, c.channel AS current_channel,
         CAST(f.unit_price AS DECIMAL(28,12)) * CAST(f.qty AS DECIMAL(20,0)) AS amount
  FROM fact_sales f LEFT JOIN cur c ON c.outlet_code = f.outlet_code
), both_sides AS (
  SELECT month, channel_master AS channel, 'asof' AS side, amount FROM l
  UNION ALL SELECT month, current_channel, 'current', amount FROM l
), g AS (
  SELECT month, channel,
         coalesce(round(sum(amount) FILTER (WHERE side = 'asof'), 2), 0) AS a,
         coalesce(round(sum(amount) FILTER (WHERE side = 'current'), 2), 0) AS c
  FROM both_sides GROUP BY ALL
)
SELECT month, channel, CAST(a AS DOUBLE) AS gross_asof_inr, CAST(c AS DOUBLE) AS gross_current_inr, CAST(c - a AS DOUBLE) AS difference_inr FROM g
