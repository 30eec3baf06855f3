-- uses: outlet_history_versions, product_history
SELECT 'outlet' AS entity, count(*) AS versions, count(*) FILTER (WHERE is_current) AS current_versions,
       (SELECT count(DISTINCT outlet_code) FROM outlet_cdc) AS raw_keys FROM outlet_history_versions
UNION ALL
SELECT 'product', count(*), count(*) FILTER (WHERE is_current), (SELECT count(DISTINCT sku_code) FROM product_cdc) FROM product_history
