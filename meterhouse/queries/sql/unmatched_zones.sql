WITH ends AS (
    SELECT 'pickup' AS trip_end, pulocationid AS locationid, pickup, total FROM priced
    UNION ALL
    SELECT 'dropoff', dolocationid, pickup, total FROM priced
)
SELECT trip_end, locationid,
       CASE WHEN locationid IS NULL THEN 'null_id'
            WHEN locationid IN (SELECT locationid FROM taxi_zone) THEN 'no_borough'
            ELSE 'not_listed' END AS reason,
       count(*) AS total_trips, sum(total)::DOUBLE AS total_revenue,
       min(pickup) AS first_pickup, max(pickup) AS last_pickup
FROM ends ANTI JOIN (FROM taxi_zone WHERE borough IS NOT NULL) AS named USING (locationid)
GROUP BY trip_end, locationid
