SELECT calendar_date, fiscal_year, fiscal_quarter, fiscal_month_no, iso_week, day_of_week, is_weekend <> 0 AS is_weekend
FROM fiscal_calendar
