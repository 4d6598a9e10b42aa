WITH events AS (
    SELECT pickup AS moment, 1 AS change FROM priced WHERE dropoff > pickup
    UNION ALL
    SELECT dropoff, -1 FROM priced WHERE dropoff > pickup
)
SELECT moment::DATE AS trip_date, count(*) AS total_trips, max(under_way)::BIGINT AS peak_trips,
       first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM (SELECT *, sum(change) OVER (ORDER BY moment) AS under_way FROM events)
WHERE change = 1
GROUP BY ALL
