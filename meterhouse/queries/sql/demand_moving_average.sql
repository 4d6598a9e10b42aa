WITH daily AS (
    SELECT pickup_borough, trip_date, count(*) AS n
    FROM located
    WHERE trip_date BETWEEN '2020-01-01' AND '2025-06-15'
    GROUP BY ALL
),
zeros AS (
    SELECT pickup_borough,
           unnest(generate_series(DATE '2020-01-01', DATE '2025-06-15', INTERVAL 1 DAY))::DATE, 0
    FROM (SELECT DISTINCT pickup_borough FROM daily)
),
dense AS (
    SELECT pickup_borough, trip_date, sum(n)::BIGINT AS total_trips
    FROM (FROM daily UNION ALL FROM zeros)
    GROUP BY ALL
)
SELECT *,
       avg(total_trips) OVER (PARTITION BY pickup_borough ORDER BY trip_date ROWS 6 PRECEDING) AS avg_7d,
       avg(total_trips) OVER (PARTITION BY pickup_borough ORDER BY trip_date ROWS 27 PRECEDING) AS avg_28d,
       (sum(total_trips) OVER (PARTITION BY pickup_borough, year(trip_date) ORDER BY trip_date))::BIGINT
           AS year_to_date_trips
FROM dense
