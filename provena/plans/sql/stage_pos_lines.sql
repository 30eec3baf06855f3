-- One row per POS line key: merged quantity, UTC/local times, business date.
SELECT txn_id, txn_line_no, basket_id, outlet_code, channel, sku_code, qty, uom, loyalty_id,
       unit_price, discount_amount, tax_amount, payment_mode, till_id, cashier_id, promo_code,
       source_file, event_ts_utc, event_ts_local, business_date, ingest_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_id, txn_line_no
                               ORDER BY event_ts_utc NULLS LAST, ingest_date NULLS LAST, source_file NULLS LAST,
                                        basket_id, outlet_code, channel, sku_code, qty, uom, loyalty_id, unit_price,
                                        discount_amount, tax_amount, payment_mode, till_id, cashier_id, promo_code) AS rn
  FROM (
    SELECT txn_id, txn_line_no, basket_id, outlet_code, channel, sku_code,
           CAST(coalesce(qty, quantity_units) AS INTEGER) AS qty, uom, loyalty_id, unit_price,
           discount_amount, tax_amount, payment_mode, till_id, cashier_id, promo_code, source_file,
           TRY_CAST(regexp_replace(event_ts, 'Z$', '') AS TIMESTAMP) AS event_ts_utc,
           TRY_CAST(regexp_replace(event_ts, 'Z$', '') AS TIMESTAMP) + INTERVAL 330 MINUTE AS event_ts_local,
           CAST(TRY_CAST(regexp_replace(event_ts, 'Z$', '') AS TIMESTAMP) + INTERVAL 330 MINUTE AS DATE) AS business_date,
           ingest_date
    FROM pos_lines
  ) c
) r
WHERE rn = 1
