-- uses: product_history
SELECT count(*) AS compared_skus, count(*) FILTER (WHERE u.eaches_per_case <> p.case_pack) AS disagreeing_skus
FROM uom_conversion u JOIN product_history p ON p.sku_code = u.sku_code AND p.is_current
