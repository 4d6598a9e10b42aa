WITH gaps AS (
    SELECT vendorid, trip_month,
           list_sum([coalesce(round(100 * try_cast(amount AS DECIMAL(24, 6))), 0)
                     FOR amount IN [total_amount, -fare_amount, -extra, -mta_tax, -tip_amount, -tolls_amount,
                                    -improvement_surcharge, -congestion_surcharge, -airport_fee]])::BIGINT AS gap
    FROM priced
)
SELECT vendorid, trip_month, count(*) AS total_trips,
       count(*) FILTER (gap > 0) AS over_trips, count(*) FILTER (gap < 0) AS under_trips,
       sum(gap)::BIGINT AS net_gap_cents, max(abs(gap)) AS max_gap_cents
FROM gaps
GROUP BY ALL
