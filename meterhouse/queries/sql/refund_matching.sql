WITH sides AS (
    SELECT *, date_trunc('month', tpep_pickup_datetime)::DATE AS trip_month,
           row_number() OVER (PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
                                           pulocationid, dolocationid, total_amount) AS copy
    FROM checked
    WHERE is_clean OR total_amount < 0
)
SELECT own.trip_month,
       count(*) FILTER (own.is_clean) AS charges,
       count(*) FILTER (NOT own.is_clean) AS refunds,
       count(refund.copy) AS matched_refunds,
       sum(if(own.is_clean, own.total_amount, 0)) AS gross_revenue,
       sum(if(refund.copy IS NULL, 0, own.total_amount)) AS reversed_revenue
FROM sides AS own
LEFT JOIN (FROM sides WHERE total_amount < 0) AS refund
       ON own.vendorid = refund.vendorid
      AND own.tpep_pickup_datetime = refund.tpep_pickup_datetime
      AND own.tpep_dropoff_datetime = refund.tpep_dropoff_datetime
      AND own.pulocationid = refund.pulocationid AND own.dolocationid = refund.dolocationid
      AND own.total_amount = -refund.total_amount AND own.copy = refund.copy
GROUP BY ALL
