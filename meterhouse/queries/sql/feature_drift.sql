WITH sides AS (
    SELECT is_new, COLUMNS(['passenger_count', 'trip_distance', 'pulocationid', 'dolocationid', 'payment_type',
                            'fare_amount', 'extra', 'mta_tax', 'tolls_amount', 'congestion_surcharge',
                            'airport_fee'])::DOUBLE
    FROM (SELECT *, false AS is_new FROM clean UNION ALL BY NAME SELECT *, true AS is_new FROM newest_clean)
    WHERE payment_type IN (1, 2)
      AND tpep_pickup_datetime >= '2024-11-01' AND tpep_pickup_datetime < '2026-01-01'
),
cells AS (
    SELECT is_new, feature, if(isnan(value), NULL, value) AS x
    FROM sides UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (is_new))))
),
deciles AS (
    SELECT feature, list(DISTINCT x) AS cuts
    FROM (
        SELECT *, row_number() OVER (PARTITION BY feature ORDER BY x) AS place,
               count(*) OVER (PARTITION BY feature) AS n
        FROM cells
        WHERE NOT is_new AND x IS NOT NULL
    )
    WHERE list_contains([ceil(k * n / 10) FOR k IN range(1, 10)], place)
    GROUP BY feature
),
binned AS (
    SELECT feature, if(x IS NULL, -1, len([cut FOR cut IN cuts IF cut < x])) AS bin,
           count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS recent_rows
    FROM cells LEFT JOIN deciles USING (feature)
    GROUP BY 1, 2
),
shares AS (
    SELECT *, (old_rows + 1) / (sum(old_rows) OVER own + count(*) OVER own) AS p,
              (recent_rows + 1) / (sum(recent_rows) OVER own + count(*) OVER own) AS q
    FROM binned
    WINDOW own AS (PARTITION BY feature)
)
SELECT feature,
       coalesce(sum(old_rows), 0)::BIGINT AS slice_rows, coalesce(sum(recent_rows), 0)::BIGINT AS new_rows,
       count(bin) AS bins, coalesce(sum((q - p) * ln(q / p)), 0) AS psi
FROM (SELECT column_name AS feature FROM (DESCRIBE SELECT * EXCLUDE (is_new) FROM sides))
LEFT JOIN shares USING (feature)
GROUP BY feature
