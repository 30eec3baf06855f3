SELECT dt, count(*) AS readings FROM reefer_readings
WHERE gateway_id = 'GWY-017' AND dt BETWEEN DATE '2026-02-09' AND DATE '2026-02-14' GROUP BY dt
