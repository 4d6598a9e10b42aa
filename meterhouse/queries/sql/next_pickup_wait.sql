WITH kept AS (FROM priced WHERE dropoff > pickup AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL),
waits AS (
    SELECT own.dolocationid, hour(own.dropoff) AS dropoff_hour,
           (epoch_us(later.pickup) - epoch_us(own.dropoff)) / 1e6 AS wait
    FROM kept AS own ASOF LEFT JOIN kept AS later
      ON own.dolocationid = later.pulocationid AND own.dropoff <= later.pickup
)
SELECT dolocationid, dropoff_hour, count(*) AS dropoffs, count(wait) AS followed,
       count(*) FILTER (wait <= 900) AS within_15_minutes, median(wait) AS median_wait_seconds
FROM waits
GROUP BY ALL
