SELECT DISTINCT seq, id, "timestamp", temperature
FROM sensor_readings
