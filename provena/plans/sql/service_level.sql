-- uses: orders_current
SELECT count(*) AS evaluable_orders,
       count(*) FILTER (WHERE order_status = 'DELIVERED' AND CAST(last_updated_ts AS DATE) <= requested_delivery_date) AS delivered_on_time,
       count(*) FILTER (WHERE order_status = 'DELIVERED' AND CAST(last_updated_ts AS DATE) > requested_delivery_date) AS delivered_late,
       count(*) FILTER (WHERE order_status <> 'DELIVERED') AS not_delivered,
       CAST(round(100 * CAST(count(*) FILTER (WHERE order_status = 'DELIVERED' AND CAST(last_updated_ts AS DATE) <= requested_delivery_date) AS DECIMAL(20,0)) / NULLIF(count(*), 0), 2) AS DOUBLE) AS service_level_pct
FROM orders_current
WHERE order_date BETWEEN DATE '2025-01-01' AND DATE '2026-06-30'
  AND requested_delivery_date <= CAST((SELECT max(order_date) FROM orders_current) - INTERVAL 2 DAY AS DATE)
