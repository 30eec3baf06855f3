WITH present AS (SELECT DISTINCT gateway_id, dt FROM reefer_readings WHERE gateway_id IS NOT NULL),
days AS (SELECT DISTINCT dt FROM reefer_readings),
ranges AS (SELECT gateway_id, min(dt) AS lo, max(dt) AS hi FROM present GROUP BY ALL)
SELECT r.gateway_id, d.dt AS missing_dt
FROM ranges r JOIN days d ON d.dt BETWEEN r.lo AND r.hi
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.gateway_id = r.gateway_id AND p.dt = d.dt)
