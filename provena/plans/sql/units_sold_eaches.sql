-- uses: fact_sales
SELECT business_date, CAST(sum(qty_eaches) AS BIGINT) AS units_sold_eaches
FROM fact_sales
WHERE business_date BETWEEN DATE '2025-01-01' AND DATE '2026-06-30'
GROUP BY ALL
