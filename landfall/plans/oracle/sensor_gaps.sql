WITH r AS (
  SELECT DISTINCT seq, id, "timestamp", temperature FROM sensor_readings
  WHERE id IS NOT NULL AND "timestamp" IS NOT NULL
), p AS (
  SELECT id, "timestamp",
         lag("timestamp") OVER (PARTITION BY id ORDER BY "timestamp", seq) AS prev
  FROM r
)
SELECT id, prev AS gap_start, "timestamp" AS gap_end, "timestamp" - prev AS gap_ms
FROM p
WHERE "timestamp" - prev > 3600000
