SELECT topic, "partition", "offset"
FROM (
  SELECT *, row_number() OVER (PARTITION BY "key", "value"
                               ORDER BY "timestamp", "partition", "offset") AS rn
  FROM ad_log_messages
)
WHERE rn = 1
