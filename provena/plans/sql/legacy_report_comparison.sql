-- uses: legacy_report_rebuild
SELECT l.week_ending, l.channel, l.gross_sales_inr AS legacy_gross_sales_inr, r.reconstructed_gross_sales_inr,
       CAST(round(100 * (CAST(r.reconstructed_gross_sales_inr AS DECIMAL(28,12)) - CAST(l.gross_sales_inr AS DECIMAL(28,12)))
                  / NULLIF(CAST(l.gross_sales_inr AS DECIMAL(28,12)), 0), 1) AS DOUBLE) AS pct_diff,
       l.units_sold AS legacy_units_sold, r.reconstructed_units_sold
FROM legacy_weekly_report l JOIN legacy_report_rebuild r ON l.week_ending = r.week_ending AND l.channel = r.channel
