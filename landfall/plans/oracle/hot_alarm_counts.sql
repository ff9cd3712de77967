WITH r AS (
  SELECT DISTINCT seq, id, "timestamp", temperature FROM sensor_readings
  WHERE id IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT id, strftime(make_timestamp("timestamp" * 1000), '%Y%m%d') AS dt,
       count(*) FILTER (WHERE temperature > 60.5 AND NOT isnan(temperature)) AS side,
       count(*) FILTER (WHERE NOT coalesce(temperature > 60.5 AND NOT isnan(temperature), false)) AS main
FROM r
GROUP BY 1, 2
