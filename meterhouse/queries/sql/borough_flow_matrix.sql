WITH flows AS (
    SELECT year(pickup) AS trip_year, pickup_borough, dropoff_borough,
           count(*) AS total_trips, sum(total)::DOUBLE AS total_revenue
    FROM routed
    GROUP BY ALL
)
SELECT own.*,
       own.total_trips / sum(own.total_trips) OVER (PARTITION BY own.trip_year, own.pickup_borough)
           AS share_of_origin,
       coalesce(back.total_trips, 0) AS return_trips
FROM flows AS own
LEFT JOIN flows AS back
       ON own.trip_year IS NOT DISTINCT FROM back.trip_year
      AND own.pickup_borough IS NOT DISTINCT FROM back.dropoff_borough
      AND own.dropoff_borough IS NOT DISTINCT FROM back.pickup_borough
