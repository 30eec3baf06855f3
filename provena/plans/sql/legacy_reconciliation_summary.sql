-- uses: legacy_report_rebuild, legacy_report_comparison
SELECT count(*) AS weeks_compared,
       CAST(round(avg(abs(CAST(pct_diff AS DECIMAL(20,1)))), 1) AS DOUBLE) AS avg_abs_pct_diff,
       min(pct_diff) AS min_pct_diff, max(pct_diff) AS max_pct_diff,
       round(CASE WHEN count(*) >= 2 THEN covar_pop(legacy_gross_sales_inr, reconstructed_gross_sales_inr)
             / NULLIF(stddev_pop(legacy_gross_sales_inr) * stddev_pop(reconstructed_gross_sales_inr), 0) END, 3) AS correlation
FROM legacy_report_comparison
