-- uses: stage_pos_lines, outlet_history, product_history
WITH om AS (
  SELECT s.outlet_code AS code, s.event_ts_utc AS ts FROM stage_pos_lines s
  WHERE NOT EXISTS (SELECT 1 FROM outlet_history o WHERE o.outlet_code = s.outlet_code AND o.valid_from <= s.event_ts_utc
                    AND s.event_ts_utc < coalesce(o.valid_to, TIMESTAMP '9999-12-31'))
), ob AS (SELECT outlet_code AS code, min(valid_from) AS f, max(coalesce(valid_to, TIMESTAMP '9999-12-31')) AS l FROM outlet_history GROUP BY 1),
pm AS (
  SELECT s.sku_code AS code, s.event_ts_utc AS ts FROM stage_pos_lines s
  WHERE NOT EXISTS (SELECT 1 FROM product_history p WHERE p.sku_code = s.sku_code AND p.valid_from <= s.event_ts_utc
                    AND s.event_ts_utc < coalesce(p.valid_to, TIMESTAMP '9999-12-31'))
), pb AS (SELECT sku_code AS code, min(valid_from) AS f, max(coalesce(valid_to, TIMESTAMP '9999-12-31')) AS l FROM product_history GROUP BY 1)
SELECT entity, total_misses, never_in_dim, after_last_version, before_first_version,
       total_misses - never_in_dim - after_last_version - before_first_version AS in_gap
FROM (
  SELECT 'outlet' AS entity, count(*) AS total_misses, count(*) FILTER (WHERE b.f IS NULL) AS never_in_dim,
         count(*) FILTER (WHERE b.f IS NOT NULL AND m.ts >= b.l) AS after_last_version,
         count(*) FILTER (WHERE b.f IS NOT NULL AND m.ts < b.f) AS before_first_version
  FROM om m LEFT JOIN ob b ON b.code = m.code
  UNION ALL
  SELECT 'product', count(*), count(*) FILTER (WHERE b.f IS NULL), count(*) FILTER (WHERE b.f IS NOT NULL AND m.ts >= b.l),
         count(*) FILTER (WHERE b.f IS NOT NULL AND m.ts < b.f)
  FROM pm m LEFT JOIN pb b ON b.code = m.code
)
