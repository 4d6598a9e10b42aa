SELECT pickup_weekday, pickup_hour,
       row_number() OVER (slot ORDER BY total_trips DESC, pulocationid) AS zone_rank,
       pulocationid, total_trips, total_trips / sum(total_trips) OVER slot AS share_of_slot
FROM (
    SELECT isodow(pickup) AS pickup_weekday, hour(pickup) AS pickup_hour, pulocationid, count(*) AS total_trips
    FROM priced
    WHERE pickup IS NOT NULL AND pulocationid IS NOT NULL
    GROUP BY ALL
)
WINDOW slot AS (PARTITION BY pickup_weekday, pickup_hour)
QUALIFY zone_rank <= 5
