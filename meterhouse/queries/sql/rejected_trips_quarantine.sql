SELECT * EXCLUDE (bad_passenger_count, bad_trip_distance, bad_payment_type, bad_total_amount, is_clean),
       concat_ws(',',
                 if(bad_passenger_count, 'bad_passenger_count', NULL),
                 if(bad_trip_distance, 'bad_trip_distance', NULL),
                 if(bad_payment_type, 'bad_payment_type', NULL),
                 if(bad_total_amount, 'bad_total_amount', NULL)) AS reasons
FROM checked
WHERE NOT is_clean
