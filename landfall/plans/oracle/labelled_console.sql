WITH r AS (
  SELECT CASE WHEN temperature > 60.5 AND NOT isnan(temperature) THEN 'side' ELSE 'main' END AS route,
         coalesce(id, 'null') || ',' || (CASE WHEN temperature IS NULL THEN 'null' WHEN isnan(temperature) THEN 'NaN' WHEN temperature = 'Infinity'::DOUBLE THEN 'Infinity' WHEN temperature = '-Infinity'::DOUBLE THEN '-Infinity' ELSE CAST(temperature AS VARCHAR) END) || ',' || coalesce(CAST("timestamp" AS VARCHAR), 'null') AS line
  FROM sensor_readings
)
SELECT route AS label, route || '> ' || line AS text FROM r
