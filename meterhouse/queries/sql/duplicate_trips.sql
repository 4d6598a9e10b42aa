SELECT * EXCLUDE (source_file),
       count(*) AS copies, count(DISTINCT source_file) AS file_count,
       min(source_file) AS first_file, max(source_file) AS last_file
FROM trips
GROUP BY ALL
HAVING copies > 1
