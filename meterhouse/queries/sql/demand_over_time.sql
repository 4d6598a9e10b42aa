SELECT trip_date,
       count(*) AS total_trips,
       round(sum(100 * total) / count(total)) / 100 AS avg_fare,
       round(sum(total), 2)::DOUBLE AS total_revenue
FROM priced
GROUP BY ALL
