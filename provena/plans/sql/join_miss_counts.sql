-- uses: fact_sales, fact_cold_chain_readings, fact_warehouse_scans
SELECT 'fact_sales' AS fact, 'outlet' AS probe, count(*) FILTER (WHERE channel_master IS NULL) AS missing_rows, count(*) AS total_rows FROM fact_sales
UNION ALL SELECT 'fact_sales', 'product', count(*) FILTER (WHERE category IS NULL), count(*) FROM fact_sales
UNION ALL SELECT 'fact_cold_chain_reading', 'warehouse', count(*) FILTER (WHERE warehouse_name IS NULL), count(*) FROM fact_cold_chain_readings
UNION ALL SELECT 'fact_wms_scan_event', 'warehouse', count(*) FILTER (WHERE warehouse_name IS NULL), count(*) FROM fact_warehouse_scans
