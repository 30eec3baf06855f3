SELECT 'outlet_master' AS feed, count(DISTINCT extract_date) AS partitions, min(extract_date) AS first_partition, max(extract_date) AS last_partition FROM outlet_cdc
UNION ALL SELECT 'product_master', count(DISTINCT extract_date), min(extract_date), max(extract_date) FROM product_cdc
UNION ALL SELECT 'sales_order_header', count(DISTINCT extract_date), min(extract_date), max(extract_date) FROM order_cdc
