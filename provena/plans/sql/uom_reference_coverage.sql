SELECT (SELECT count(DISTINCT sku_code) FROM product_cdc) AS distinct_skus,
       (SELECT count(*) FROM uom_conversion) AS uom_rows,
       (SELECT count(*) FROM (SELECT DISTINCT sku_code FROM product_cdc WHERE sku_code IS NOT NULL) p
         WHERE NOT EXISTS (SELECT 1 FROM uom_conversion u WHERE u.sku_code = p.sku_code)) AS skus_missing_conversion
