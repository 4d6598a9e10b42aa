WITH cells AS (
    FROM (
        SELECT source_file,
               COLUMNS(* EXCLUDE (source_file, store_and_fwd_flag, tpep_pickup_datetime, tpep_dropoff_datetime))::DOUBLE
        FROM trips
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (source_file))))
)
SELECT source_file, column_name, count(*) AS row_count,
       count(*) FILTER (value IS NULL) AS null_count,
       count(*) FILTER (isnan(value)) AS nan_count,
       count(DISTINCT value) FILTER (NOT isnan(value)) AS distinct_count,
       min(value) FILTER (NOT isnan(value)) AS min_value,
       max(value) FILTER (NOT isnan(value)) AS max_value
FROM cells
GROUP BY ALL
