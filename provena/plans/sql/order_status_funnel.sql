-- uses: orders_current
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, source_system, order_status, count(*) AS orders,
       CAST(round(sum(CAST(order_value_gross AS DECIMAL(28,12))), 2) AS DOUBLE) AS order_value_gross,
       count(*) FILTER (WHERE partner_api_freight_flag) AS flagged_orders
FROM orders_current GROUP BY ALL
