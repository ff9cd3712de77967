WITH r AS (
  SELECT DISTINCT seq, id, "timestamp", temperature FROM sensor_readings
), c AS (
  SELECT *, max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
  FROM r
)
SELECT seq, id, "timestamp", strftime(make_timestamp("timestamp" * 1000), '%Y%m%d') AS dt,
       strftime(make_timestamp(clock * 1000), '%Y%m%d') AS clock_dt
FROM c
WHERE "timestamp" IS NOT NULL AND clock IS NOT NULL
  AND floor("timestamp" / 86400000) < floor(clock / 86400000)
