WITH landed AS (
  SELECT 'pos_transactions' AS feed, 'ingest_date=' || strftime(ingest_date, '%Y-%m-%d') AS partition, count(*) AS actual_rows FROM pos_lines GROUP BY ALL
  UNION ALL SELECT 'reefer_telemetry', 'dt=' || strftime(dt, '%Y-%m-%d'), count(*) FROM reefer_readings GROUP BY ALL
  UNION ALL SELECT 'wms_scan_events', 'dt=' || strftime(dt, '%Y-%m-%d'), count(*) FROM wms_scans GROUP BY ALL
), expected AS (SELECT feed, partition, CAST(sum(row_count) AS BIGINT) AS expected_rows FROM feed_manifest GROUP BY ALL)
SELECT * FROM (
  SELECT coalesce(e.feed, l.feed) AS feed, coalesce(e.partition, l.partition) AS partition, e.expected_rows, l.actual_rows,
         CASE WHEN l.actual_rows IS NULL THEN 'MISSING' WHEN e.expected_rows IS NULL THEN 'UNLISTED'
              WHEN e.expected_rows <> l.actual_rows THEN 'COUNT_MISMATCH' ELSE 'OK' END AS status
  FROM expected e FULL OUTER JOIN landed l ON e.feed = l.feed AND e.partition = l.partition
) WHERE status <> 'OK'
