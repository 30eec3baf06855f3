-- uses: stage_pos_lines
SELECT month, lag_days, lines,
       CAST((20000 * lines + sum(lines) OVER (PARTITION BY month)) // (2 * sum(lines) OVER (PARTITION BY month)) AS DOUBLE) / 100 AS share_pct
FROM (SELECT CAST(date_trunc('month', business_date) AS DATE) AS month,
             CAST(date_diff('day', business_date, ingest_date) AS INTEGER) AS lag_days, count(*) AS lines
      FROM stage_pos_lines GROUP BY ALL)
