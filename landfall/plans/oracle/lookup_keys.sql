SELECT DISTINCT id FROM filter_id WHERE id IS NOT NULL
