-- uses: stage_reefer_readings
SELECT r.device_id, r.telemetry_vendor, r.firmware_version, r.warehouse_code, w.warehouse_name,
       w.region_name, r.gateway_id, r.route_code, r.reading_ts_utc, r.temp_value, r.temp_unit_resolved,
       r.temp_c, r.temp_c > 8 AS above_band, r.temp_c < 2 AS below_band, r.door_open_flag, r.source_dt
FROM stage_reefer_readings r LEFT JOIN warehouse_master w ON w.warehouse_code = r.warehouse_code
