SELECT id, "timestamp", temperature, seq
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, seq DESC) AS rn
  FROM sensor_readings
  WHERE id IS NOT NULL AND "timestamp" IS NOT NULL
)
WHERE rn = 1
