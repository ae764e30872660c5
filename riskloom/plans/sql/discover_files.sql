-- Export files (names ending in .csv, case-sensitive) in code-point order of the name.
SELECT file_name,
       CAST(row_number() OVER (ORDER BY file_name) AS INTEGER) AS file_rank,
       row_number() OVER (ORDER BY file_name) = 1 AS is_first,
       COUNT(*) AS line_count
FROM landing_lines
WHERE suffix(file_name, '.csv')
GROUP BY file_name
