WITH numbered AS (
    SELECT *, count(*) OVER peers AS peer_trips, row_number() OVER (peers ORDER BY fare) AS place
    FROM priced
    WHERE pickup IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND fare IS NOT NULL
    WINDOW peers AS (PARTITION BY pulocationid, dolocationid, year(pickup))
),
quartiles AS (
    SELECT *, max(if(place = ceil(peer_trips / 4), fare, NULL)) OVER route AS q1,
              max(if(place = ceil(3 * peer_trips / 4), fare, NULL)) OVER route AS q3
    FROM numbered
    WINDOW route AS (PARTITION BY pulocationid, dolocationid, year(pickup))
)
SELECT vendorid, tpep_pickup_datetime, pulocationid, dolocationid, trip_distance, fare_amount, source_file,
       peer_trips, q1::DOUBLE AS q1_fare, q3::DOUBLE AS q3_fare
FROM quartiles
WHERE 2 * (fare - q3) > 3 * (q3 - q1)
