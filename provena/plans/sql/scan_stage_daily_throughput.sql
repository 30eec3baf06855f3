-- uses: stage_wms_scans
SELECT s.warehouse_code, max(w.warehouse_name) AS warehouse_name, event_date, event_type, count(*) AS scans,
       count(DISTINCT scan_id) AS distinct_scans, CAST(sum(qty_cases) AS BIGINT) AS cases,
       count(DISTINCT pallet_id) AS pallets, count(DISTINCT operator_id) AS operators
FROM stage_wms_scans s LEFT JOIN warehouse_master w ON w.warehouse_code = s.warehouse_code
GROUP BY s.warehouse_code, event_date, event_type
