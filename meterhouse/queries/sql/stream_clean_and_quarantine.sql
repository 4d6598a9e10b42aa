SELECT source_file,
       count(*) FILTER (is_clean) AS clean_rows,
       count(*) FILTER (NOT is_clean) AS quarantined_rows,
       count(*) FILTER (bad_passenger_count) AS bad_passenger_count,
       count(*) FILTER (bad_trip_distance) AS bad_trip_distance,
       count(*) FILTER (bad_payment_type) AS bad_payment_type,
       count(*) FILTER (bad_total_amount) AS bad_total_amount
FROM checked
GROUP BY source_file
