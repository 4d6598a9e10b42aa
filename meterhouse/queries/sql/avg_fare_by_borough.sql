SELECT pickup_borough,
       count(*) AS total_trips,
       round(sum(100 * fare) / count(fare)) / 100 AS avg_fare,
       round(sum(100 * tip) / count(tip)) / 100 AS avg_tip,
       round(sum(100 * miles) / count(miles)) / 100 AS avg_distance,
       round(sum(100 * total) / count(total)) / 100 AS avg_total_amount,
       round(sum(total), 2)::DOUBLE AS total_revenue
FROM located
GROUP BY ALL
