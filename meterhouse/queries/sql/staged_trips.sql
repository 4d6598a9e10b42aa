SELECT * REPLACE (round(passenger_count)::BIGINT AS passenger_count)
         RENAME (vendorid AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
                 tpep_dropoff_datetime AS dropoff_datetime, ratecodeid AS rate_code_id,
                 pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id)
FROM clean
