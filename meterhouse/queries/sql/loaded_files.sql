SELECT source_file AS file_name, count(*) AS raw_rows
FROM trips
WHERE source_file IS NOT NULL
GROUP BY ALL
