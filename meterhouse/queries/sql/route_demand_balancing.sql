WITH RECURSIVE recent AS (FROM newest_clean WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL),
fitted AS (
    SELECT 0 AS step, pulocationid, dolocationid, base_trips,
           coalesce(pickups, 0) AS pickups, coalesce(dropoffs, 0) AS dropoffs,
           base_trips::DOUBLE AS projected_trips
    FROM (SELECT pulocationid, dolocationid, count(*) AS base_trips FROM clean GROUP BY ALL)
    LEFT JOIN (SELECT pulocationid, count(*) AS pickups FROM recent GROUP BY ALL) USING (pulocationid)
    LEFT JOIN (SELECT dolocationid, count(*) AS dropoffs FROM recent GROUP BY ALL) USING (dolocationid)
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    UNION ALL
    SELECT step + 1, pulocationid, dolocationid, base_trips, pickups, dropoffs,
           coalesce(projected_trips * if(step % 2 = 0, pickups, dropoffs) / nullif(
               sum(projected_trips) OVER (PARTITION BY if(step % 2 = 0, pulocationid, dolocationid)), 0), 0)
    FROM fitted
    WHERE step < 40
)
SELECT pulocationid, dolocationid, base_trips, projected_trips FROM fitted WHERE step = 40
