SELECT DISTINCT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, total_amount
FROM clean
SEMI JOIN (SELECT * REPLACE (-total_amount AS total_amount) FROM trips) AS refunds
    USING (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, total_amount)
