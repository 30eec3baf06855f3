-- uses: stage_pos_lines, outlet_history, product_history
SELECT s.txn_id, s.txn_line_no, s.basket_id, s.outlet_code, s.sku_code, s.business_date, s.event_ts_utc,
       s.event_ts_local, s.channel AS channel_pos, o.channel AS channel_master, o.outlet_format,
       o.city AS outlet_city, o.route_code, o.warehouse_code, p.category, p.brand, p.is_chilled,
       p.gst_rate_pct, p.case_pack, s.qty, s.uom,
       CASE WHEN s.uom = 'CS' THEN CAST(s.qty AS BIGINT) * p.case_pack ELSE CAST(s.qty AS BIGINT) END AS qty_eaches,
       s.unit_price, s.discount_amount, s.tax_amount, s.payment_mode, s.promo_code, s.source_file
FROM stage_pos_lines s
LEFT JOIN outlet_history o
  ON o.outlet_code = s.outlet_code AND o.valid_from <= s.event_ts_utc
 AND s.event_ts_utc < coalesce(o.valid_to, TIMESTAMP '9999-12-31 00:00:00')
LEFT JOIN product_history p
  ON p.sku_code = s.sku_code AND p.valid_from <= s.event_ts_utc
 AND s.event_ts_utc < coalesce(p.valid_to, TIMESTAMP '9999-12-31 00:00:00')
