-- uses: fact_sales
SELECT channel_master AS channel, business_date, count(DISTINCT basket_id) AS basket_count
FROM fact_sales
WHERE business_date BETWEEN DATE '2025-01-01' AND DATE '2026-06-30'
GROUP BY ALL
