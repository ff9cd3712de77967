SELECT * FROM (VALUES (1, 'timestamp', 'string'), (2, 'record1', 'string'), (3, 'record2', 'string'),
                      (4, 'record3', 'string'), (5, 'record4', 'string')) AS t(position, name, type)
