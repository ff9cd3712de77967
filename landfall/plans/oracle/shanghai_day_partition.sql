SELECT seq, "timestamp",
       strftime(timezone('Asia/Shanghai', to_timestamp("timestamp" / 1000.0)), '%Y%m%d') AS dt
FROM sensor_readings
WHERE "timestamp" IS NOT NULL
