-- Typed site-local scan time and date; repeats kept.
SELECT scan_id, warehouse_code, event_type, order_number, sku_code, batch_id, qty_cases, pallet_id,
       dock_door, operator_id, handheld_device,
       TRY_CAST(event_ts AS TIMESTAMP) AS event_ts_local,
       CAST(TRY_CAST(event_ts AS TIMESTAMP) AS DATE) AS event_date,
       dt AS source_dt
FROM wms_scans
