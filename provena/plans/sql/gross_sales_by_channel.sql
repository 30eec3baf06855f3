-- uses: fact_sales
SELECT channel_master AS channel, business_date,
       CAST(round(sum(CAST(unit_price AS DECIMAL(28,12)) * CAST(qty AS DECIMAL(20,0))), 2) AS DOUBLE) AS gross_sales_inr,
       CAST(sum(qty) AS BIGINT) AS units_sold_native, count(*) AS line_count
FROM fact_sales
WHERE business_date BETWEEN DATE '2025-01-01' AND DATE '2026-06-30'
GROUP BY ALL
