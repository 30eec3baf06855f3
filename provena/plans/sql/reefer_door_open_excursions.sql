-- uses: fact_cold_chain_readings
SELECT warehouse_name, month, door_open_readings,
       CAST((20000 * open_hits + door_open_readings) // NULLIF(2 * door_open_readings, 0) AS DOUBLE) / 100 AS door_open_excursion_pct,
       door_closed_readings,
       CAST((20000 * closed_hits + door_closed_readings) // NULLIF(2 * door_closed_readings, 0) AS DOUBLE) / 100 AS door_closed_excursion_pct
FROM (
  SELECT warehouse_name, CAST(date_trunc('month', reading_ts_utc) AS DATE) AS month,
         count(*) FILTER (WHERE temp_c IS NOT NULL AND door_open_flag = 1) AS door_open_readings,
         count(*) FILTER (WHERE door_open_flag = 1 AND above_band) AS open_hits,
         count(*) FILTER (WHERE temp_c IS NOT NULL AND door_open_flag = 0) AS door_closed_readings,
         count(*) FILTER (WHERE door_open_flag = 0 AND above_band) AS closed_hits
  FROM fact_cold_chain_readings GROUP BY ALL
)
