WITH span AS (
  SELECT date_trunc('year', min(calendar_date) - INTERVAL 3 MONTH) + INTERVAL 3 MONTH AS first,
         date_trunc('year', max(calendar_date) - INTERVAL 3 MONTH) + INTERVAL 15 MONTH - INTERVAL 1 DAY AS last
  FROM fiscal_calendar
), days AS (SELECT CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS d FROM span)
SELECT d AS calendar_date, 'FY' || right(CAST(year(d) + CASE WHEN month(d) >= 4 THEN 1 ELSE 0 END AS VARCHAR), 2) AS fiscal_year,
       'Q' || CAST((month(d) + 8) % 12 // 3 + 1 AS VARCHAR) AS fiscal_quarter, CAST((month(d) + 8) % 12 + 1 AS INTEGER) AS fiscal_month_no,
       CAST(weekofyear(d) AS INTEGER) AS iso_week, dayname(d) AS day_of_week, isodow(d) >= 6 AS is_weekend
FROM days
