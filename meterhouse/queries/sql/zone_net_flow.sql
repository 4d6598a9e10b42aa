WITH ends AS (
    SELECT pulocationid AS locationid, date_trunc('hour', pickup) AS hour_start, -1 AS change FROM priced
    UNION ALL
    SELECT dolocationid, date_trunc('hour', dropoff), 1 FROM priced
)
SELECT locationid, hour_start,
       count(*) FILTER (change < 0) AS departures, count(*) FILTER (change > 0) AS arrivals,
       sum(change)::BIGINT AS net_inflow,
       (sum(sum(change)) OVER (PARTITION BY locationid, hour_start::DATE ORDER BY hour_start))::BIGINT AS day_balance
FROM ends
WHERE locationid IS NOT NULL AND hour_start IS NOT NULL
GROUP BY locationid, hour_start
