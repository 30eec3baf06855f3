-- uses: fact_sales
SELECT sku_code, week_start, units_eaches, lines, selling_outlets,
       CAST(NULLIF(units_eaches, 0) AS DOUBLE) / NULLIF(selling_outlets, 0) AS eaches_per_outlet
FROM (SELECT sku_code, CAST(date_trunc('week', business_date) AS DATE) AS week_start, CAST(sum(qty_eaches) AS BIGINT) AS units_eaches,
             count(*) AS lines, count(DISTINCT outlet_code) AS selling_outlets
      FROM fact_sales GROUP BY ALL)
