-- uses: stage_pos_lines, product_history
SELECT month, lag_days, CAST(round(gross, 2) AS DOUBLE) AS gross_sales_inr, units_sold_eaches, line_count,
       CAST(round(CAST(sum(gross) OVER (PARTITION BY month ORDER BY lag_days ASC NULLS LAST
                                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * 100 AS DECIMAL(38,11))
                  / NULLIF(sum(gross) OVER (PARTITION BY month), 0), 2) AS DOUBLE) AS landed_gross_pct
FROM (
  SELECT CAST(date_trunc('month', s.business_date) AS DATE) AS month,
         CAST(date_diff('day', s.business_date, s.ingest_date) AS INTEGER) AS lag_days,
         sum(CAST(s.unit_price AS DECIMAL(28,12)) * CAST(s.qty AS DECIMAL(20,0))) AS gross,
         sum(CASE WHEN s.uom = 'CS' THEN CAST(s.qty AS BIGINT) * p.case_pack ELSE CAST(s.qty AS BIGINT) END) AS units_sold_eaches,
         count(*) AS line_count
  FROM stage_pos_lines s
  LEFT JOIN product_history p
    ON p.sku_code = s.sku_code AND p.valid_from <= s.event_ts_utc
   AND s.event_ts_utc < coalesce(p.valid_to, TIMESTAMP '9999-12-31 00:00:00')
  GROUP BY ALL
)
