SELECT seq, id, "timestamp", temperature
FROM sensor_readings
WHERE temperature > 60.5 AND NOT isnan(temperature)
