-- uses: stage_pos_lines, stage_reefer_readings, stage_wms_scans
SELECT feed, raw_rows, staged_rows, raw_rows - staged_rows AS dropped_rows FROM (
  SELECT 'pos_transactions' AS feed, (SELECT count(*) FROM pos_lines) AS raw_rows, (SELECT count(*) FROM stage_pos_lines) AS staged_rows
  UNION ALL SELECT 'reefer_telemetry', (SELECT count(*) FROM reefer_readings), (SELECT count(*) FROM stage_reefer_readings)
  UNION ALL SELECT 'wms_scan_events', (SELECT count(*) FROM wms_scans), (SELECT count(*) FROM stage_wms_scans)
)
