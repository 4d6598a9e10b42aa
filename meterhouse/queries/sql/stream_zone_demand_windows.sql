SELECT pulocationid, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS total_trips, sum(total)::DOUBLE AS total_revenue
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, pickup) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM priced
    WHERE pickup IS NOT NULL AND pulocationid IS NOT NULL
)
GROUP BY ALL
