WITH t AS (
  SELECT 'outlet_master' AS feed, extract_date, CAST(TRY_CAST(regexp_replace(__op_ts, 'Z$', '') AS TIMESTAMP) AS DATE) AS d FROM outlet_cdc
  UNION ALL SELECT 'product_master', extract_date, CAST(TRY_CAST(regexp_replace(__op_ts, 'Z$', '') AS TIMESTAMP) AS DATE) FROM product_cdc
  UNION ALL SELECT 'sales_order_header', extract_date, CAST(TRY_CAST(regexp_replace(__op_ts, 'Z$', '') AS TIMESTAMP) AS DATE) FROM order_cdc
)
SELECT feed, count(*) AS records, count(*) FILTER (WHERE extract_date > d AND d >= DATE '2025-01-01') AS late_records,
       CAST(max(date_diff('day', d, extract_date)) FILTER (WHERE extract_date > d AND d >= DATE '2025-01-01') AS INTEGER) AS max_lag_days
FROM t GROUP BY feed
