-- uses: fact_cold_chain_readings
SELECT warehouse_name, telemetry_vendor, month, readings, excursion_readings,
       CAST(round(100 * CAST(excursion_readings AS DECIMAL(20,0)) / NULLIF(readings, 0), 2) AS DOUBLE) AS excursion_pct,
       CAST(round(100 * CAST(below AS DECIMAL(20,0)) / NULLIF(readings, 0), 2) AS DOUBLE) AS below_band_pct
FROM (
  SELECT warehouse_name, telemetry_vendor, CAST(date_trunc('month', reading_ts_utc) AS DATE) AS month,
         count(temp_c) AS readings, count(*) FILTER (WHERE above_band) AS excursion_readings,
         count(*) FILTER (WHERE below_band) AS below
  FROM fact_cold_chain_readings
  WHERE reading_ts_utc >= TIMESTAMP '2025-01-01 00:00:00' AND reading_ts_utc <= TIMESTAMP '2026-06-30 00:00:00'
  GROUP BY ALL
) g
