WITH landed AS (
  SELECT 'reefer_readings' AS feed, gateway_id AS source, dt AS day FROM reefer_readings
  UNION ALL SELECT 'wms_scans', warehouse_code, dt FROM wms_scans
  UNION ALL SELECT 'pos_lines', NULL, ingest_date FROM pos_lines
  UNION ALL SELECT 'order_cdc', NULL, extract_date FROM order_cdc
  UNION ALL SELECT 'outlet_cdc', NULL, extract_date FROM outlet_cdc
  UNION ALL SELECT 'product_cdc', NULL, extract_date FROM product_cdc
), spans AS (
  SELECT feed, source, first, last
  FROM (SELECT feed, source, min(day) AS first FROM landed WHERE source IS NOT NULL OR feed NOT IN ('reefer_readings', 'wms_scans') GROUP BY ALL)
  JOIN (SELECT feed, max(day) AS last FROM landed GROUP BY ALL) USING (feed)
), days AS (
  SELECT feed, source, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day FROM spans
), volumes AS (
  SELECT d.feed, d.source, d.day, count(l.feed) AS n
  FROM days d LEFT JOIN landed l ON l.feed = d.feed AND l.source IS NOT DISTINCT FROM d.source AND l.day = d.day
  GROUP BY ALL
), judged AS (
  SELECT *, median(n) OVER before AS usual, count(*) OVER before AS known FROM volumes
  WINDOW before AS (PARTITION BY feed, source ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT feed, source, day, CAST(usual AS DOUBLE) AS expected_rows, n AS actual_rows, CASE WHEN n = 0 THEN 'SILENT' ELSE 'LOW' END AS status
FROM judged WHERE known = 28 AND n < usual / 2
