SELECT pickup_borough, trip_date,
       count(*) AS total_trips,
       round(sum(100 * total) / count(total)) / 100 AS avg_fare
FROM located
GROUP BY ALL
