-- uses: stage_reefer_readings
SELECT device_id, CAST(reading_ts_utc AS DATE) AS day, count(*) AS readings, count(temp_c) AS valued,
       min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c, avg(temp_c) AS avg_temp_c,
       count(*) FILTER (WHERE temp_c > 8) AS above_band_readings, count(*) FILTER (WHERE door_open_flag = 1) AS door_open_readings
FROM stage_reefer_readings GROUP BY ALL
