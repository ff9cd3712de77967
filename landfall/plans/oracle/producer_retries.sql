WITH r AS (
  SELECT strftime(timezone('UTC', "timestamp"), '%Y%m%d') AS append_day,
         row_number() OVER (PARTITION BY "key", "value" ORDER BY "timestamp", "partition", "offset") AS rn
  FROM ad_log_messages
)
SELECT append_day, count(*) AS records, count(*) FILTER (WHERE rn > 1) AS retries
FROM r
GROUP BY append_day
