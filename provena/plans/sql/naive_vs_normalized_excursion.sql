-- uses: fact_cold_chain_readings
SELECT 'all' AS scope, CAST(NULL AS VARCHAR) AS telemetry_vendor, count(temp_c) AS readings,
       CAST((20000 * count(*) FILTER (WHERE temp_value > 8) + count(temp_value)) // NULLIF(2 * count(temp_value), 0) AS DOUBLE) / 100 AS naive_pct,
       CAST((20000 * count(*) FILTER (WHERE above_band) + count(temp_c)) // NULLIF(2 * count(temp_c), 0) AS DOUBLE) / 100 AS normalized_pct
FROM fact_cold_chain_readings
UNION ALL
SELECT 'vendor', telemetry_vendor, count(*),
       CAST((2000 * count(*) FILTER (WHERE temp_value > 8) + count(*)) // (2 * count(*)) AS DOUBLE) / 10,
       CAST((2000 * count(*) FILTER (WHERE above_band) + count(*)) // (2 * count(*)) AS DOUBLE) / 10
FROM fact_cold_chain_readings WHERE temp_c IS NOT NULL GROUP BY telemetry_vendor
