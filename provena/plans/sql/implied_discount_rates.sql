-- uses: fact_sales
SELECT rate, count(*) AS lines FROM (
  SELECT CAST(round(CAST(discount_amount AS DECIMAL(28,12))
              / NULLIF(CAST(unit_price AS DECIMAL(28,12)) * CAST(qty AS DECIMAL(20,0)), 0), 3) AS DOUBLE) AS rate
  FROM fact_sales WHERE discount_amount > 0
) GROUP BY rate ORDER BY lines DESC, rate ASC NULLS LAST LIMIT 10
