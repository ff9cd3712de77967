SELECT seq, id, "timestamp", temperature
FROM sensor_readings
WHERE id IS NOT NULL AND "timestamp" IS NOT NULL
