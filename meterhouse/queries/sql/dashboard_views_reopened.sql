WITH readings AS (
    SELECT unnest([1, 2]) AS reading_no, tpep_pickup_datetime AS pickup, pulocationid, payment_type FROM clean
    UNION ALL
    SELECT 2, tpep_pickup_datetime, pulocationid, payment_type
    FROM newest_clean ANTI JOIN trips ON file_name = source_file
    WHERE suffix(file_name, '.parquet')
),
zoned AS (FROM readings LEFT JOIN taxi_zone ON pulocationid = locationid),
keyed AS (
    SELECT reading_no, 'stg_trips' AS view_name, json_array(row_number() OVER ()) AS row_key FROM readings
    UNION ALL SELECT reading_no, 'demand_over_time', json_array(pickup::DATE) FROM readings
    UNION ALL SELECT reading_no, 'revenue_over_time', json_array(pickup::DATE) FROM readings
    UNION ALL SELECT reading_no, 'trips_by_hour', json_array(hour(pickup)) FROM readings
    UNION ALL SELECT reading_no, 'payment_type_breakdown', json_array(payment_type) FROM readings
    UNION ALL SELECT reading_no, 'avg_fare_by_borough', json_array(borough) FROM zoned
    UNION ALL SELECT reading_no, 'trips_by_borough', json_array(borough, pickup::DATE) FROM zoned
)
SELECT reading_no, view_name, count(DISTINCT row_key) AS row_count, count(row_key) AS total_trips
FROM range(1, 3) AS numbers(reading_no)
CROSS JOIN (
    SELECT unnest(['stg_trips', 'demand_over_time', 'revenue_over_time', 'trips_by_hour',
                   'payment_type_breakdown', 'avg_fare_by_borough', 'trips_by_borough']) AS view_name
)
LEFT JOIN keyed USING (reading_no, view_name)
GROUP BY ALL
