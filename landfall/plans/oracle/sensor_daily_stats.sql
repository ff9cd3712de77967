WITH r AS (
  SELECT DISTINCT seq, id, "timestamp", temperature FROM sensor_readings
  WHERE id IS NOT NULL AND "timestamp" IS NOT NULL
), f AS (
  SELECT id, strftime(make_timestamp("timestamp" * 1000), '%Y%m%d') AS dt,
         CASE WHEN temperature IS NOT NULL AND NOT isnan(temperature) AND NOT isinf(temperature)
              THEN temperature END AS t
  FROM r
)
SELECT id, dt, count(*) AS readings, count(t) AS finite, min(t) AS min_temp, max(t) AS max_temp,
       avg(t) AS avg_temp
FROM f
GROUP BY id, dt
