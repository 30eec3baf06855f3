-- uses: fact_sales
WITH baskets AS (
    SELECT date_trunc('month', business_date)::DATE AS month, channel_master AS channel, basket_id,
           count(DISTINCT (txn_id, txn_line_no)) AS lines, sum(qty_eaches)::BIGINT AS eaches
    FROM fact_sales WHERE basket_id IS NOT NULL GROUP BY ALL
), sized AS (
    SELECT month, channel, 'lines' AS measure, lines AS size FROM baskets
    UNION ALL SELECT month, channel, 'eaches', eaches FROM baskets
)
SELECT month, channel, measure, size, count(*) AS baskets,
       count(*) / sum(count(*)) OVER (PARTITION BY month, channel, measure) AS share
FROM sized GROUP BY month, channel, measure, size
