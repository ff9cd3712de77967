WITH keys AS (
    SELECT id, added_at, NULL::TIMESTAMP AS removed_at FROM filter_id WHERE id IS NOT NULL
    UNION ALL
    SELECT id, added_at::TIMESTAMP, removed_at::TIMESTAMP FROM filter_id_removed WHERE id IS NOT NULL
), clocked AS (
    SELECT id, seq, max("timestamp") OVER (ORDER BY seq) AS clock
    FROM (SELECT DISTINCT ON (seq) * FROM sensor_readings)
), days AS (
    SELECT id, seq, date_trunc('day', make_timestamp(clock * 1000)) AS today FROM clocked
    WHERE clock IS NOT NULL AND id IS NOT NULL
), loads AS (
    SELECT DISTINCT k.id, m.midnight
    FROM keys k JOIN (SELECT DISTINCT today AS midnight FROM days
                      UNION SELECT unnest(generate_series(TIMESTAMP '2025-06-01', TIMESTAMP '2025-07-02', INTERVAL 1 DAY))) m
      ON k.added_at <= m.midnight AND (k.removed_at IS NULL OR m.midnight < k.removed_at)
    WHERE m.midnight >= TIMESTAMP '2025-06-01'
), first_loads AS (SELECT id, min(midnight) AS first FROM loads GROUP BY id)
SELECT d.id, count(*) AS readings, min(seq) AS first_seq, max(seq) AS last_seq
FROM days d JOIN first_loads f ON f.id = d.id AND f.first < d.today
WHERE NOT EXISTS (SELECT 1 FROM loads l WHERE l.id = d.id AND l.midnight = d.today)
GROUP BY d.id
