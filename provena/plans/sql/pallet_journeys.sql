-- uses: fact_warehouse_scans
WITH stages AS (
  SELECT * FROM (VALUES ('RECEIVE', 1), ('PUTAWAY', 2), ('PICK', 3), ('PACK', 4), ('STAGE', 5), ('DISPATCH', 6)) v(stage, k)
), seen AS (
  SELECT warehouse_code, pallet_id, stage, k, min(event_ts_local) AS seen_at
  FROM fact_warehouse_scans JOIN stages ON stage = event_type
  WHERE pallet_id IS NOT NULL AND event_ts_local IS NOT NULL
  GROUP BY ALL
), waits AS (
  SELECT *, epoch(lead(seen_at) OVER (PARTITION BY warehouse_code, pallet_id ORDER BY k) - seen_at) / 60 AS wait FROM seen
), pallets AS (
  SELECT warehouse_code, pallet_id, any_value(warehouse_name) AS warehouse_name, count(DISTINCT scan_id) AS scans
  FROM fact_warehouse_scans WHERE pallet_id IS NOT NULL AND event_ts_local IS NOT NULL AND event_type IN (SELECT stage FROM stages)
  GROUP BY ALL
)
SELECT p.warehouse_code, p.pallet_id, p.warehouse_name, p.scans,
       max(seen_at) FILTER (stage = 'RECEIVE') AS received_at, max(seen_at) FILTER (stage = 'DISPATCH') AS dispatched_at,
       epoch(max(seen_at) FILTER (stage = 'DISPATCH') - max(seen_at) FILTER (stage = 'RECEIVE')) / 60 AS dock_to_dispatch_minutes,
       list_filter(['RECEIVE', 'PUTAWAY', 'PICK', 'PACK', 'STAGE', 'DISPATCH'], lambda s: NOT list_contains(list(stage), s)) AS missing_stages,
       max(wait) AS longest_wait_minutes,
       first(stage ORDER BY wait DESC NULLS LAST, k) FILTER (wait IS NOT NULL) AS waited_after
FROM pallets p JOIN waits w ON w.warehouse_code IS NOT DISTINCT FROM p.warehouse_code AND w.pallet_id = p.pallet_id
GROUP BY ALL
