SELECT column_name, count(cell) AS row_count, count(*) FILTER (cell = '') AS missing_count,
       count(*) FILTER (cell = 'ERROR') AS error_count, count(*) FILTER (cell = 'UNKNOWN') AS unknown_count,
       row_count - missing_count - error_count - unknown_count AS other_count
FROM (SELECT column_name FROM (DESCRIBE cafe_transactions))
LEFT JOIN (UNPIVOT (SELECT coalesce(COLUMNS(*), '') FROM cafe_transactions) ON COLUMNS(*) INTO NAME column_name VALUE cell)
USING (column_name)
GROUP BY column_name
