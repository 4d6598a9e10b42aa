SELECT pickup_borough, dropoff_borough, hour(pickup) AS pickup_hour, count(*) AS total_trips,
       quantile_cont(seconds, 0.5) AS median_seconds,
       quantile_cont(seconds, 0.9) AS p90_seconds,
       quantile_cont(trip_distance / (seconds / 3600), 0.5) AS median_mph
FROM routed
WHERE seconds >= 1
GROUP BY ALL
