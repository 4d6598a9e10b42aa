WITH names AS (
    FROM unnest(['passenger_count', 'trip_distance', 'pulocationid', 'dolocationid', 'payment_type',
                 'fare_amount', 'extra', 'mta_tax', 'tolls_amount', 'congestion_surcharge', 'airport_fee',
                 'total_amount']) WITH ORDINALITY AS listed(name, place)
),
vectors AS (
    SELECT [passenger_count, trip_distance, pulocationid, dolocationid, payment_type, fare_amount, extra,
            mta_tax, tolls_amount, congestion_surcharge, airport_fee, total_amount] AS x
    FROM training
)
SELECT a.name AS column_a, b.name AS column_b, count(x) AS pair_rows,
       if(count(DISTINCT x[a.place]) > 1 AND count(DISTINCT x[b.place]) > 1, corr(x[a.place], x[b.place]), NULL)
           AS correlation
FROM names AS a JOIN names AS b ON a.place < b.place
LEFT JOIN vectors ON NOT isnan(x[a.place] + x[b.place])
GROUP BY a.name, b.name
