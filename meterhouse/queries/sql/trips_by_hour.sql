SELECT hour(pickup) AS pickup_hour,
       count(*) AS total_trips,
       round(sum(100 * total) / count(total)) / 100 AS avg_fare,
       round(sum(100 * miles) / count(miles)) / 100 AS avg_distance
FROM priced
GROUP BY ALL
