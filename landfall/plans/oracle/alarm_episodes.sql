WITH r AS (
  SELECT DISTINCT seq, id, "timestamp", temperature FROM sensor_readings
  WHERE id IS NOT NULL AND "timestamp" IS NOT NULL
), h AS (
  SELECT *, coalesce(temperature > 60.5 AND NOT isnan(temperature), false) AS hot,
         row_number() OVER (PARTITION BY id ORDER BY "timestamp", seq) AS pos
  FROM r
), g AS (
  SELECT *, pos - row_number() OVER (PARTITION BY id, hot ORDER BY "timestamp", seq) AS grp
  FROM h
)
SELECT id, arg_min(seq, pos) AS start_seq, min("timestamp") AS start_ts, max("timestamp") AS end_ts,
       count(*) AS readings, max(temperature) AS max_temp
FROM g
WHERE hot
GROUP BY id, grp
