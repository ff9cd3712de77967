WITH k AS (
  SELECT id, min(epoch_us(added_at)) AS us FROM filter_id WHERE id IS NOT NULL GROUP BY id
), l AS (
  SELECT id, greatest(epoch_us(TIMESTAMPTZ '2025-06-01 00:00:00+00'),
                      CASE WHEN us % 86400000000 = 0 THEN us
                           ELSE us - (us % 86400000000) + 86400000000 END) AS load_us
  FROM k
)
SELECT id, strftime(make_timestamp(load_us), '%Y%m%d') AS first_load FROM l
