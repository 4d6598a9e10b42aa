SELECT * FROM (VALUES
    ('null_zone_id', 'error', (SELECT count(*) FROM taxi_zone WHERE locationid IS NULL)),
    ('duplicate_zone_id', 'error',
     (SELECT count(*) FROM (SELECT locationid FROM taxi_zone GROUP BY ALL HAVING count(locationid) > 1))),
    ('mart_count_mismatch', 'error', (SELECT count(*) FROM routed) - (SELECT count(*) FROM clean)),
    ('bad_passenger_count', 'warning', (SELECT count(*) FROM checked WHERE bad_passenger_count)),
    ('bad_trip_distance', 'warning', (SELECT count(*) FROM checked WHERE bad_trip_distance)),
    ('bad_total_amount', 'warning', (SELECT count(*) FROM checked WHERE bad_total_amount)),
    ('bad_payment_type', 'warning', (SELECT count(*) FROM checked WHERE bad_payment_type)),
    ('unknown_payment_code', 'warning', (SELECT count(*) FROM clean WHERE payment_type NOT BETWEEN 1 AND 6)),
    ('unmatched_pickup_zone', 'warning',
     (SELECT count(*) FROM clean ANTI JOIN taxi_zone ON pulocationid = locationid)),
    ('unmatched_dropoff_zone', 'warning',
     (SELECT count(*) FROM clean ANTI JOIN taxi_zone ON dolocationid = locationid))
) AS checks(check_name, severity, violations)
