SELECT strftime(make_timestamp("timestamp" * 1000), '%Y%m%d') AS dt, id, "timestamp", temperature, seq
FROM (SELECT DISTINCT * FROM sensor_readings)
WHERE id IS NOT NULL AND "timestamp" BETWEEN -62135596800000 AND 253402300799999
QUALIFY row_number() OVER (PARTITION BY id, "timestamp" ORDER BY seq DESC) = 1
