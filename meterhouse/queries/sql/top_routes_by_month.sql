WITH ranked AS (
    SELECT trip_month,
           row_number() OVER (PARTITION BY trip_month ORDER BY sum(total) DESC, pulocationid, dolocationid)
               AS route_rank,
           pulocationid, dolocationid, count(*) AS total_trips, sum(total)::DOUBLE AS total_revenue
    FROM priced
    WHERE pickup IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY trip_month, pulocationid, dolocationid
)
SELECT own.*, earlier.route_rank AS previous_rank
FROM ranked AS own
LEFT JOIN ranked AS earlier
       ON own.pulocationid = earlier.pulocationid AND own.dolocationid = earlier.dolocationid
      AND earlier.trip_month = own.trip_month - INTERVAL 1 MONTH
WHERE own.route_rank <= 10
