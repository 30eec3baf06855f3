-- uses: stage_reefer_readings
WITH readings AS (
    SELECT device_id, reading_ts_utc AS ts, max(temp_c) AS temp_c FROM stage_reefer_readings
    WHERE reading_ts_utc IS NOT NULL AND temp_c IS NOT NULL GROUP BY ALL
), spans AS (
    SELECT *, lead(ts) OVER (PARTITION BY device_id ORDER BY ts) AS until FROM readings
), split AS (
    SELECT *, unnest(generate_series(date_trunc('day', ts)::TIMESTAMP, until, INTERVAL 1 DAY)) AS midnight
    FROM spans WHERE until IS NOT NULL
), pieces AS (
    SELECT device_id, midnight::DATE AS day, temp_c,
           date_diff('microsecond', greatest(ts, midnight), least(until, midnight + INTERVAL 1 DAY)) AS us
    FROM split
), daily AS (
    SELECT device_id, day, sum(us) AS observed, coalesce(sum(us) FILTER (temp_c > 8), 0) AS above
    FROM pieces WHERE us > 0 GROUP BY ALL
)
SELECT device_id, day, observed / 60000000.0 AS observed_minutes, above / 60000000.0 AS excursion_minutes,
       rank() OVER (PARTITION BY day ORDER BY above DESC)::INT AS risk_rank
FROM daily
