WITH counts AS (
    SELECT source_file, date_trunc('month', tpep_pickup_datetime)::DATE AS trip_month,
           if(regexp_full_match(source_file, 'yellow_tripdata_\d{4}-\d{2}\.parquet'),
              try_cast(source_file[17:23] || '-01' AS DATE), NULL) AS file_month,
           count(*) AS row_count
    FROM trips
    GROUP BY ALL
)
SELECT source_file, trip_month, file_month, date_diff('month', trip_month, file_month) AS months_late,
       row_count, row_count / sum(row_count) OVER (PARTITION BY source_file) AS share_of_file
FROM counts
