SELECT trip_date, year(trip_date) AS year, month(trip_date) AS month, hour(pickup) AS pickup_hour,
       pickup_borough, dropoff_borough, payment_type,
       count(*) AS total_trips,
       round(sum(100 * total) / count(total)) / 100 AS avg_total_amount,
       round(sum(100 * miles) / count(miles)) / 100 AS avg_trip_distance,
       round(sum(100 * tip) / count(tip)) / 100 AS avg_tip_amount,
       round(sum(total), 2)::DOUBLE AS total_revenue
FROM routed
GROUP BY ALL
