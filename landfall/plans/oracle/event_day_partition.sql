SELECT seq, "timestamp", strftime(make_timestamp("timestamp" * 1000), '%Y%m%d') AS dt
FROM sensor_readings
WHERE "timestamp" IS NOT NULL
