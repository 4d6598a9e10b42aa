SELECT *,
       total_revenue / max(total_revenue) OVER (
           calendar RANGE BETWEEN INTERVAL 1 MONTH PRECEDING AND INTERVAL 1 MONTH PRECEDING) AS month_ratio,
       total_revenue / max(total_revenue) OVER (
           calendar RANGE BETWEEN INTERVAL 1 YEAR PRECEDING AND INTERVAL 1 YEAR PRECEDING) AS year_ratio
FROM (
    SELECT pickup_borough, trip_month, count(*) AS total_trips, sum(total)::DOUBLE AS total_revenue
    FROM located
    WHERE pickup IS NOT NULL
    GROUP BY ALL
)
WINDOW calendar AS (PARTITION BY pickup_borough ORDER BY trip_month)
