SELECT 'pos_lines.outlet_code' AS source, outlet_code AS code, count(*) AS rows FROM pos_lines
 WHERE outlet_code IS NOT NULL AND outlet_code NOT IN (SELECT outlet_code FROM outlet_cdc WHERE outlet_code IS NOT NULL) GROUP BY ALL
UNION ALL SELECT 'order_cdc.outlet_code', outlet_code, count(*) FROM order_cdc
 WHERE outlet_code IS NOT NULL AND outlet_code NOT IN (SELECT outlet_code FROM outlet_cdc WHERE outlet_code IS NOT NULL) GROUP BY ALL
UNION ALL SELECT 'pos_lines.sku_code', sku_code, count(*) FROM pos_lines
 WHERE sku_code IS NOT NULL AND sku_code NOT IN (SELECT sku_code FROM product_cdc WHERE sku_code IS NOT NULL) GROUP BY ALL
UNION ALL SELECT 'wms_scans.sku_code', sku_code, count(*) FROM wms_scans
 WHERE sku_code IS NOT NULL AND sku_code NOT IN (SELECT sku_code FROM product_cdc WHERE sku_code IS NOT NULL) GROUP BY ALL
UNION ALL SELECT 'reefer_readings.warehouse_code', warehouse_code, count(*) FROM reefer_readings
 WHERE warehouse_code IS NOT NULL AND warehouse_code NOT IN (SELECT warehouse_code FROM warehouse_master) GROUP BY ALL
UNION ALL SELECT 'wms_scans.warehouse_code', warehouse_code, count(*) FROM wms_scans
 WHERE warehouse_code IS NOT NULL AND warehouse_code NOT IN (SELECT warehouse_code FROM warehouse_master) GROUP BY ALL
UNION ALL SELECT 'order_cdc.warehouse_code', warehouse_code, count(*) FROM order_cdc
 WHERE warehouse_code IS NOT NULL AND warehouse_code NOT IN (SELECT warehouse_code FROM warehouse_master) GROUP BY ALL
