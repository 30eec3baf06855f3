SELECT telemetry_vendor, count(*) AS readings, count(*) FILTER (WHERE temp_unit IS NULL) AS null_unit,
       CAST((2000 * count(*) FILTER (WHERE temp_unit IS NULL) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS pct_null
FROM reefer_readings GROUP BY ALL
