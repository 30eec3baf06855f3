-- uses: fact_warehouse_scans
SELECT warehouse_name, count(*) AS days,
       CAST(round(sum(CAST(gap AS DECIMAL(20,0))) / count(*), 1) AS DOUBLE) AS avg_gap_minutes
FROM (
  SELECT warehouse_name, event_date,
         floor(med_d / 60000000) - floor(med_r / 60000000) AS gap
  FROM (
    SELECT warehouse_name, event_date,
           quantile_cont(epoch_us(event_ts_local), 0.5) FILTER (WHERE event_type = 'RECEIVE') AS med_r,
           quantile_cont(epoch_us(event_ts_local), 0.5) FILTER (WHERE event_type = 'DISPATCH') AS med_d
    FROM fact_warehouse_scans
    WHERE event_date BETWEEN DATE '2025-01-01' AND DATE '2026-06-30'
    GROUP BY ALL
  ) m
  WHERE med_r IS NOT NULL AND med_d IS NOT NULL
) d
GROUP BY ALL
