-- uses: stage_wms_scans
SELECT s.scan_id, s.warehouse_code, w.warehouse_name, w.region_name, s.event_type, s.order_number,
       s.sku_code, s.pallet_id, s.qty_cases, s.event_ts_local, s.event_date, s.source_dt
FROM stage_wms_scans s LEFT JOIN warehouse_master w ON w.warehouse_code = s.warehouse_code
