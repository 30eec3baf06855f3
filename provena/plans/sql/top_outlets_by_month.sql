-- uses: fact_sales
SELECT month, channel, rank, outlet_code, gross_sales_inr FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY month, channel ORDER BY gross_sales_inr DESC NULLS LAST, outlet_code) AS INTEGER) AS rank
  FROM (SELECT CAST(date_trunc('month', business_date) AS DATE) AS month, channel_master AS channel, outlet_code,
               CAST(round(sum(CAST(unit_price AS DECIMAL(28,12)) * CAST(qty AS DECIMAL(20,0))), 2) AS DOUBLE) AS gross_sales_inr
        FROM fact_sales WHERE channel_master IS NOT NULL GROUP BY ALL)
) WHERE rank <= 5
