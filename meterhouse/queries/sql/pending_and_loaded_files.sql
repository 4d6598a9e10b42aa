WITH sightings AS (
    SELECT split_part(object_path, '/', -1) AS file_name, landed_at
    FROM landing_objects
    WHERE prefix(object_path, 'dataset/trips/') AND suffix(object_path, '.parquet')
    UNION ALL
    SELECT source_file, NULL FROM trips WHERE source_file IS NOT NULL
)
SELECT file_name,
       CASE count(landed_at) WHEN count(*) THEN 'pending' WHEN 0 THEN 'removed' ELSE 'loaded' END AS state,
       count(landed_at) AS object_count,
       count(*) - count(landed_at) AS raw_rows,
       max(landed_at) AS last_landed_at
FROM sightings
GROUP BY ALL
