WITH RECURSIVE rides AS (
    SELECT *, row_number() OVER (ORDER BY pickup, dropoff, pulocationid, dolocationid, vendorid) AS ride
    FROM (SELECT DISTINCT vendorid, pickup, dropoff, pulocationid, dolocationid FROM priced)
    WHERE dropoff > pickup AND vendorid IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
),
choices AS (
    SELECT own.ride, own.dropoff, later.ride AS chosen
    FROM rides AS own
    ASOF JOIN (SELECT vendorid, pulocationid, pickup, min(ride) AS ride FROM rides GROUP BY ALL) AS later
      ON own.vendorid = later.vendorid AND own.dolocationid = later.pulocationid AND own.dropoff <= later.pickup
    WHERE later.pickup <= own.dropoff + INTERVAL 15 MINUTE
),
links AS (SELECT first(ride ORDER BY dropoff DESC, ride) AS ride, chosen FROM choices GROUP BY chosen),
walked AS (
    SELECT ride AS head, ride FROM rides ANTI JOIN links ON rides.ride = links.chosen
    UNION ALL
    SELECT head, chosen FROM walked JOIN links USING (ride)
),
whole AS (
    SELECT head, vendorid, min(pickup)::DATE AS start_date, count(*) AS chain_length,
           (epoch_us(max(dropoff)) - epoch_us(min(pickup))) / 1e6 AS span
    FROM walked JOIN rides USING (ride)
    GROUP BY head, vendorid
)
SELECT vendorid, start_date, chain_length, count(*) AS chains, sum(span) AS total_seconds
FROM whole
GROUP BY ALL
