SELECT CASE WHEN temperature > 60.5 AND NOT isnan(temperature) THEN 'side' ELSE 'main' END AS route,
       strftime(make_timestamp("timestamp" * 1000), '%Y%m%d') AS nc_date,
       coalesce(id, 'null') || ',' || (CASE WHEN temperature IS NULL THEN 'null' WHEN isnan(temperature) THEN 'NaN' WHEN temperature = 'Infinity'::DOUBLE THEN 'Infinity' WHEN temperature = '-Infinity'::DOUBLE THEN '-Infinity' ELSE CAST(temperature AS VARCHAR) END) || ',' || CAST("timestamp" AS VARCHAR) AS line
FROM sensor_readings
WHERE "timestamp" IS NOT NULL
