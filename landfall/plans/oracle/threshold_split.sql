SELECT seq, id, "timestamp", temperature,
       CASE WHEN temperature > 60.5 AND NOT isnan(temperature) THEN 'side' ELSE 'main' END AS route
FROM sensor_readings
