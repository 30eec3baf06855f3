-- Product SCD2 versions.
SELECT sku_code, product_name, category, brand, case_pack, mrp, list_price, gst_rate_pct,
       shelf_life_days, is_chilled, status, op_ts AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM (
  SELECT *, lead(op_ts) OVER (PARTITION BY sku_code ORDER BY op_ts NULLS LAST, __seq NULLS LAST) AS valid_to
  FROM (SELECT *, TRY_CAST(regexp_replace(__op_ts, 'Z$', '') AS TIMESTAMP) AS op_ts FROM product_cdc) c
) v
WHERE __op IS NULL OR __op <> 'D'
