-- uses: fact_sales
SELECT business_date, lines, compared, mismatched,
       CAST((20000 * mismatched + compared) // NULLIF(2 * compared, 0) AS DOUBLE) / 100 AS mismatch_pct
FROM (SELECT business_date, count(*) AS lines,
             count(*) FILTER (WHERE channel_pos IS NOT NULL AND channel_master IS NOT NULL) AS compared,
             count(*) FILTER (WHERE channel_pos <> channel_master) AS mismatched
      FROM fact_sales GROUP BY ALL)
