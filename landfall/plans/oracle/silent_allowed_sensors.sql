SELECT DISTINCT id FROM filter_id f
WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sensor_readings r WHERE r.id = f.id)
