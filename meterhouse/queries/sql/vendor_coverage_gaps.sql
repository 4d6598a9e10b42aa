WITH active AS (
    SELECT vendorid, tpep_pickup_datetime::DATE AS day, count(*) AS n FROM trips GROUP BY ALL
)
SELECT earlier.vendorid, earlier.day + 1 AS gap_start, later.day - 1 AS gap_end,
       later.day - earlier.day - 1 AS gap_days, earlier.n AS trips_before, later.n AS trips_after
FROM active AS earlier ASOF JOIN active AS later ON earlier.vendorid = later.vendorid AND earlier.day < later.day
WHERE gap_days > 0
