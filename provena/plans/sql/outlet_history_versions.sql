-- Outlet SCD2 versions with capture sequence.
SELECT outlet_code, outlet_name, channel, outlet_format, city, route_code, warehouse_code,
       credit_limit, credit_terms_days, gst_number, status,
       op_ts AS valid_from, valid_to, valid_to IS NULL AS is_current, __seq
FROM (
  SELECT *, lead(op_ts) OVER (PARTITION BY outlet_code ORDER BY op_ts NULLS LAST, __seq NULLS LAST) AS valid_to
  FROM (SELECT *, TRY_CAST(regexp_replace(__op_ts, 'Z$', '') AS TIMESTAMP) AS op_ts FROM outlet_cdc) c
) v
WHERE __op IS NULL OR __op <> 'D'
