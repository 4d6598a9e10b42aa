SELECT clean.*, origin.borough AS pickup_borough, destination.borough AS dropoff_borough
FROM clean
LEFT JOIN taxi_zone AS origin ON pulocationid = origin.locationid
LEFT JOIN taxi_zone AS destination ON dolocationid = destination.locationid
