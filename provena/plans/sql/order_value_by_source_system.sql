-- uses: orders_current
SELECT source_system, count(*) AS orders,
       CAST(round(sum(CAST(order_value_gross AS DECIMAL(28,12))) / count(order_value_gross), 0) AS DOUBLE) AS avg_order_value_gross,
       CAST(round(sum(CAST(order_value_gross AS DECIMAL(28,12))), 0) AS DOUBLE) AS total_order_value_gross
FROM orders_current
WHERE order_date BETWEEN DATE '2025-01-01' AND DATE '2026-06-30'
GROUP BY ALL
