SELECT id, "timestamp", temperature, seq
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, seq DESC) AS rn
  FROM sensor_readings r
  WHERE id IS NOT NULL AND "timestamp" IS NOT NULL
    AND EXISTS (SELECT 1 FROM filter_id f WHERE f.id = r.id)
)
WHERE rn = 1
