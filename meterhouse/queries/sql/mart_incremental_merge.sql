WITH old_and_new AS (
    SELECT *, tpep_pickup_datetime AS pickup,
           try_cast(total_amount AS DECIMAL(24, 6)) AS total,
           try_cast(trip_distance AS DECIMAL(24, 6)) AS miles,
           try_cast(tip_amount AS DECIMAL(24, 6)) AS tip
    FROM (SELECT *, false AS is_new FROM trips UNION ALL SELECT *, true FROM unloaded)
    WHERE try_cast(COLUMNS(['passenger_count', 'trip_distance', 'total_amount']) AS DECIMAL(24, 6)) > 0
      AND payment_type <> 6
)
SELECT pickup::DATE AS trip_date, year(pickup) AS year, month(pickup) AS month,
       hour(pickup) AS pickup_hour,
       origin.borough AS pickup_borough, destination.borough AS dropoff_borough, payment_type,
       count(*) AS total_trips,
       round(sum(100 * total) / count(total)) / 100 AS avg_total_amount,
       round(sum(100 * miles) / count(miles)) / 100 AS avg_trip_distance,
       round(sum(100 * tip) / count(tip)) / 100 AS avg_tip_amount,
       round(sum(total), 2)::DOUBLE AS total_revenue,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM old_and_new
LEFT JOIN taxi_zone AS origin ON pulocationid = origin.locationid
LEFT JOIN taxi_zone AS destination ON dolocationid = destination.locationid
GROUP BY ALL
