WITH c AS (
  SELECT *, max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS clock
  FROM sensor_readings
), k AS (
  SELECT id, min(epoch_us(added_at)) AS us FROM filter_id WHERE id IS NOT NULL GROUP BY id
)
SELECT c.seq, c.id, c."timestamp", c.temperature
FROM c JOIN k ON c.id = k.id
WHERE c.clock IS NOT NULL
  AND k.us <= (c.clock - ((c.clock % 86400000) + 86400000) % 86400000) * 1000
