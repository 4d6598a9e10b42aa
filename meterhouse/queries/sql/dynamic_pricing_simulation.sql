WITH kept AS (
    FROM priced
    WHERE fare > 0 AND COLUMNS(['pulocationid', 'dolocationid', 'pickup', 'dropoff']) IS NOT NULL
),
pickups AS (SELECT pulocationid, date_trunc('hour', pickup) AS earlier, count(*) AS p FROM kept GROUP BY ALL),
dropoffs AS (
    SELECT dolocationid AS pulocationid, date_trunc('hour', dropoff) AS earlier, count(*) AS d
    FROM kept GROUP BY ALL
),
replayed AS (
    SELECT *,
           least(greatest((coalesce(p, 0) + 1) / (coalesce(d, 0) + 1), 1), max_multiplier) AS multiplier,
           total_amount + (multiplier - 1) * fare_amount AS price,
           pow(price / total_amount, elasticity) AS weight
    FROM (SELECT *, date_trunc('hour', pickup) - INTERVAL 1 HOUR AS earlier FROM kept)
    LEFT JOIN pickups USING (pulocationid, earlier)
    LEFT JOIN dropoffs USING (pulocationid, earlier),
    (SELECT unnest([1.5, 2])::DOUBLE AS max_multiplier),
    (SELECT unnest([-0.5, -1.5])::DOUBLE AS elasticity)
)
SELECT max_multiplier, elasticity, pulocationid, hour(pickup) AS pickup_hour, count(*) AS total_trips,
       count(*) FILTER (multiplier > 1) AS surged_trips, sum(total)::DOUBLE AS actual_revenue,
       sum(weight) AS expected_trips, sum(weight * price) AS expected_revenue
FROM replayed
GROUP BY ALL
