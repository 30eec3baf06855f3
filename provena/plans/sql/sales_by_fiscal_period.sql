-- uses: fact_sales
WITH cal AS (
  SELECT CAST(d AS DATE) AS calendar_date,
         'FY' || lpad(CAST((CASE WHEN month(d) >= 4 THEN year(d) ELSE year(d) - 1 END + 1) % 100 AS VARCHAR), 2, '0') AS fiscal_year,
         'Q' || CAST((((month(d) - 4) % 12 + 12) % 12) // 3 + 1 AS VARCHAR) AS fiscal_quarter,
         CAST((((month(d) - 4) % 12 + 12) % 12) + 1 AS INTEGER) AS fiscal_month_no
  FROM range(DATE '2025-01-01', DATE '2026-07-01', INTERVAL 1 DAY) t(d)
)
SELECT fiscal_year, fiscal_quarter, fiscal_month_no, channel_master AS channel,
       CAST(round(sum(CAST(unit_price AS DECIMAL(28,12)) * CAST(qty AS DECIMAL(20,0))), 2) AS DOUBLE) AS gross_sales_inr,
       CAST(sum(qty_eaches) AS BIGINT) AS units_sold_eaches, count(*) AS line_count, count(DISTINCT basket_id) AS basket_count
FROM fact_sales f JOIN cal c ON f.business_date = c.calendar_date
GROUP BY ALL
