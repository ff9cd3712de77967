SELECT seq, id, "timestamp", temperature
FROM sensor_readings r
WHERE EXISTS (SELECT 1 FROM filter_id f WHERE f.id = r.id)
