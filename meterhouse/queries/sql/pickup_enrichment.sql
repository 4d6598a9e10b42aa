SELECT clean.*, borough AS pickup_borough
FROM clean LEFT JOIN taxi_zone ON pulocationid = locationid
