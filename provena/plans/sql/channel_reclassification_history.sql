-- uses: outlet_history_versions
SELECT outlet_code, channel_before, channel AS channel_after, valid_from AS changed_at, is_current
FROM (
  SELECT *, lag(channel) OVER (PARTITION BY outlet_code ORDER BY valid_from, valid_to NULLS LAST, __seq) AS channel_before
  FROM outlet_history_versions
) v
WHERE channel_before IS NOT NULL AND channel IS NOT NULL AND channel_before <> channel
  AND valid_from >= TIMESTAMP '2025-01-01 00:00:00' AND valid_from <= TIMESTAMP '2026-06-30 00:00:00'
