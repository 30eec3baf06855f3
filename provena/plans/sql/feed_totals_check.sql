WITH actual AS (
  SELECT 'pos_transactions' AS feed, count(*) AS actual_rows FROM pos_lines
  UNION ALL SELECT 'reefer_telemetry', count(*) FROM reefer_readings
  UNION ALL SELECT 'wms_scan_events', count(*) FROM wms_scans
), expected AS (SELECT feed, CAST(sum(row_count) AS BIGINT) AS expected_rows FROM feed_manifest GROUP BY feed)
SELECT a.feed, e.expected_rows, a.actual_rows, a.actual_rows - e.expected_rows AS difference,
       CASE WHEN a.actual_rows - e.expected_rows = 0 THEN 'OK' ELSE 'FAIL' END AS status
FROM actual a LEFT JOIN expected e ON e.feed = a.feed
