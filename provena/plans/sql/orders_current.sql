-- Highest __seq per order wins; a winning delete removes the order.
SELECT order_number, outlet_code, warehouse_code, route_code,
       TRY_CAST(order_date AS DATE) AS order_date,
       TRY_CAST(requested_delivery_date AS DATE) AS requested_delivery_date,
       order_status, line_count, order_value_gross, discount_amount, tax_amount, source_system,
       source_system = 'PARTNER_API' AS partner_api_freight_flag,
       TRY_CAST(regexp_replace(__op_ts, 'Z$', '') AS TIMESTAMP) AS last_updated_ts
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_number ORDER BY __seq DESC) AS rn FROM order_cdc
) r
WHERE rn = 1 AND (__op IS NULL OR __op <> 'D')
