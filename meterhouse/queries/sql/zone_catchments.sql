WITH RECURSIVE routes AS (
    SELECT pulocationid, dolocationid, count(*) AS n FROM clean WHERE pulocationid <> dolocationid GROUP BY ALL
),
places AS (
    SELECT locationid, first(dolocationid ORDER BY n DESC, dolocationid) AS main_destination,
           coalesce(sum(n), 0) AS departures
    FROM (SELECT pulocationid AS locationid FROM routes UNION SELECT dolocationid FROM routes)
    LEFT JOIN routes ON locationid = pulocationid
    GROUP BY locationid
),
edges AS (
    SELECT locationid AS here, main_destination AS there FROM places
    UNION SELECT main_destination, locationid FROM places
),
reached AS (
    SELECT locationid, locationid AS here FROM places
    UNION SELECT locationid, there FROM reached JOIN edges USING (here)
)
SELECT locationid, main_destination, catchment_id,
       count(*) OVER area AS catchment_zones, (sum(departures) OVER area)::BIGINT AS catchment_trips
FROM places JOIN (SELECT locationid, min(here) AS catchment_id FROM reached GROUP BY ALL) USING (locationid)
WINDOW area AS (PARTITION BY catchment_id)
