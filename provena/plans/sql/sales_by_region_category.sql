-- uses: fact_sales
SELECT CAST(date_trunc('month', business_date) AS DATE) AS month, w.region_name, category,
       CAST(round(sum(CAST(unit_price AS DECIMAL(28,12)) * CAST(qty AS DECIMAL(20,0))), 2) AS DOUBLE) AS gross_sales_inr,
       count(*) AS line_count, count(DISTINCT outlet_code) AS outlets
FROM fact_sales f LEFT JOIN warehouse_master w ON w.warehouse_code = f.warehouse_code
GROUP BY ALL
