SELECT 'outlet' AS entity, outlet_code AS code, TRY_CAST(regexp_replace(__op_ts, 'Z$', '') AS TIMESTAMP) AS op_ts,
       count(*) AS records, min(__seq) AS seq_min, max(__seq) AS seq_max
FROM outlet_cdc GROUP BY outlet_code, __op_ts HAVING count(*) >= 2
UNION ALL
SELECT 'product', sku_code, TRY_CAST(regexp_replace(__op_ts, 'Z$', '') AS TIMESTAMP), count(*), min(__seq), max(__seq)
FROM product_cdc GROUP BY sku_code, __op_ts HAVING count(*) >= 2
