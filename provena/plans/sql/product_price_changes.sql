WITH v AS (
  SELECT sku_code, mrp, op_ts AS valid_from, valid_to, __seq
  FROM (SELECT *, lead(op_ts) OVER (PARTITION BY sku_code ORDER BY op_ts NULLS LAST, __seq NULLS LAST) AS valid_to
        FROM (SELECT *, TRY_CAST(regexp_replace(__op_ts, 'Z$', '') AS TIMESTAMP) AS op_ts FROM product_cdc))
  WHERE __op IS NULL OR __op <> 'D'
)
SELECT sku_code, valid_from AS changed_at, mrp_before, mrp AS mrp_after,
       CAST(sign(a - b) * ((20000 * abs(a - b) + abs(b)) // NULLIF(2 * abs(b), 0)) AS DOUBLE) / 100 AS pct_change
FROM (SELECT *, CAST(round(mrp * 100) AS HUGEINT) AS a, CAST(round(mrp_before * 100) AS HUGEINT) AS b
      FROM (SELECT *, lag(mrp) OVER (PARTITION BY sku_code ORDER BY valid_from, valid_to NULLS LAST, __seq) AS mrp_before FROM v))
WHERE mrp_before IS NOT NULL AND mrp IS NOT NULL AND mrp_before <> mrp
