WITH r AS (
  SELECT DISTINCT seq, id, "timestamp", temperature FROM sensor_readings
  WHERE id IS NOT NULL AND "timestamp" IS NOT NULL AND temperature IS NOT NULL
    AND NOT isnan(temperature) AND NOT isinf(temperature)
), s AS (
  SELECT sensor, max(temp) AS start FROM temperatures WHERE sensor IS NOT NULL GROUP BY sensor
)
SELECT r.id, r.seq, r."timestamp", r.temperature AS step, coalesce(s.start, 0.0) AS start,
       coalesce(s.start, 0.0) + sum(r.temperature) OVER (PARTITION BY r.id ORDER BY r."timestamp", r.seq
                                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS level
FROM r LEFT JOIN s ON r.id = s.sensor
