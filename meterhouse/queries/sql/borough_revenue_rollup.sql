WITH dated AS (SELECT year(pickup) AS trip_year, month(pickup) AS month_no, pickup_borough, total FROM located)
SELECT 'borough' AS grain, trip_year, month_no, pickup_borough,
       count(*) AS total_trips, sum(total)::DOUBLE AS total_revenue, avg(total) AS avg_total_amount,
       sum(total) / sum(sum(total)) OVER (PARTITION BY trip_year, month_no) AS share_of_parent
FROM dated GROUP BY trip_year, month_no, pickup_borough
UNION ALL
SELECT 'month', trip_year, month_no, NULL, count(*), sum(total), avg(total),
       sum(total) / sum(sum(total)) OVER (PARTITION BY trip_year)
FROM dated GROUP BY trip_year, month_no
UNION ALL
SELECT 'year', trip_year, NULL, NULL, count(*), sum(total), avg(total), sum(total) / sum(sum(total)) OVER ()
FROM dated GROUP BY trip_year
UNION ALL
SELECT 'all', NULL, NULL, NULL, count(*), sum(total), avg(total), NULL
FROM dated HAVING count(*) > 0
