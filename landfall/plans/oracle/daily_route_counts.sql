SELECT strftime(make_timestamp("timestamp" * 1000), '%Y%m%d') AS nc_date,
       CASE WHEN temperature > 60.5 AND NOT isnan(temperature) THEN 'side' ELSE 'main' END AS route,
       count(*) AS lines
FROM sensor_readings
WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2
