WITH daily AS (
    SELECT pulocationid, trip_date, count(*) AS total_trips
    FROM priced
    WHERE pickup IS NOT NULL AND pulocationid IS NOT NULL
    GROUP BY ALL
),
lookback AS (SELECT *, trip_date - 7 * unnest(range(1, 9))::INT AS earlier_date FROM daily)
SELECT own.pulocationid, own.trip_date, own.total_trips,
       avg(coalesce(earlier.total_trips, 0)) AS baseline_mean,
       stddev_pop(coalesce(earlier.total_trips, 0)) AS baseline_stddev,
       (own.total_trips - baseline_mean) / nullif(baseline_stddev, 0) AS z_score
FROM lookback AS own
LEFT JOIN daily AS earlier ON own.pulocationid = earlier.pulocationid AND own.earlier_date = earlier.trip_date
GROUP BY own.pulocationid, own.trip_date, own.total_trips
