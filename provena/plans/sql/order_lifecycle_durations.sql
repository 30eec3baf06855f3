-- uses: orders_current
WITH t AS (
  SELECT order_number,
         min(ts) FILTER (WHERE order_status = 'CREATED') AS c,
         min(ts) FILTER (WHERE order_status = 'DISPATCHED') AS s,
         min(ts) FILTER (WHERE order_status = 'DELIVERED') AS d
  FROM (SELECT *, TRY_CAST(regexp_replace(__op_ts, 'Z$', '') AS TIMESTAMP) AS ts FROM order_cdc WHERE __op IS NULL OR __op <> 'D')
  GROUP BY 1
), h AS (
  SELECT o.warehouse_code, (epoch_us(t.s) - epoch_us(t.c)) / 3600000000.0 AS hs, (epoch_us(t.d) - epoch_us(t.c)) / 3600000000.0 AS hd
  FROM orders_current o LEFT JOIN t ON t.order_number = o.order_number
)
SELECT warehouse_code, count(*) AS orders, count(hs) AS dispatched_orders, quantile_cont(hs, 0.5) AS median_hours_to_dispatch,
       count(hd) AS delivered_orders, quantile_cont(hd, 0.5) AS median_hours_to_delivery
FROM h GROUP BY ALL
