SELECT seq, id, EXISTS (SELECT 1 FROM temperatures t WHERE t.sensor = r.id) AS matched
FROM sensor_readings r
