SELECT strftime(month, 'yellow_tripdata_%Y-%m.parquet') AS file_name, month::DATE AS file_month
FROM generate_series(DATE '2020-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) AS calendar(month)
WHERE 'dataset/trips/' || file_name NOT IN (SELECT object_path FROM landing_objects)
