SELECT strftime(make_timestamp("timestamp" * 1000), '%Y%m%d') AS dt, count(DISTINCT id) AS sensors
FROM sensor_readings
WHERE id IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY 1
