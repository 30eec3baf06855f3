-- uses: fact_sales
SELECT month, channel, payment_mode, CAST(round(gross, 2) AS DOUBLE) AS gross_sales_inr, line_count,
       CAST(round(CAST(gross * 100 AS DECIMAL(38,11)) / NULLIF(sum(gross) OVER (PARTITION BY month, channel), 0), 2) AS DOUBLE) AS share_pct
FROM (
  SELECT CAST(date_trunc('month', business_date) AS DATE) AS month, channel_master AS channel, payment_mode,
         sum(CAST(unit_price AS DECIMAL(28,12)) * CAST(qty AS DECIMAL(20,0))) AS gross, count(*) AS line_count
  FROM fact_sales GROUP BY ALL
)
