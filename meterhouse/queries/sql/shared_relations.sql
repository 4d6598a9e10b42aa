-- DuckDB binds only those of these relations that a query uses.
WITH checked AS (
    SELECT *,
           NOT coalesce(passenger_count > 0 AND NOT isnan(passenger_count), false) AS bad_passenger_count,
           NOT coalesce(trip_distance > 0 AND NOT isnan(trip_distance), false) AS bad_trip_distance,
           coalesce(payment_type, 6) = 6 AS bad_payment_type,
           NOT coalesce(total_amount > 0 AND NOT isnan(total_amount), false) AS bad_total_amount,
           NOT (bad_passenger_count OR bad_trip_distance OR bad_payment_type OR bad_total_amount) AS is_clean
    FROM trips
),
clean AS (
    SELECT * EXCLUDE (bad_passenger_count, bad_trip_distance, bad_payment_type, bad_total_amount, is_clean)
    FROM checked
    WHERE is_clean
),
-- Clean trips with short names and exact amounts, in which NaN is null.
-- round(sum(100 * x) / count(x)) / 100 is then an exact mean, because halves are exact doubles.
priced AS (
    SELECT *,
           tpep_pickup_datetime AS pickup,
           tpep_dropoff_datetime AS dropoff,
           pickup::DATE AS trip_date,
           date_trunc('month', pickup)::DATE AS trip_month,
           floor((epoch_us(dropoff) - epoch_us(pickup)) / 1e6)::BIGINT AS seconds,
           try_cast(total_amount AS DECIMAL(24, 6)) AS total,
           try_cast(fare_amount AS DECIMAL(24, 6)) AS fare,
           try_cast(tip_amount AS DECIMAL(24, 6)) AS tip,
           try_cast(trip_distance AS DECIMAL(24, 6)) AS miles
    FROM clean
),
located AS (
    SELECT priced.*, borough AS pickup_borough
    FROM priced LEFT JOIN taxi_zone ON pulocationid = locationid
),
routed AS (
    SELECT located.*, borough AS dropoff_borough
    FROM located LEFT JOIN taxi_zone ON dolocationid = locationid
),
training AS (
    FROM clean
    WHERE payment_type IN (1, 2)
      AND tpep_pickup_datetime >= '2024-11-01' AND tpep_pickup_datetime < '2026-01-01'
),
-- The rows of the landed files that have all trip columns, in the raw table's columns and types.
landed AS (
    SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
           passenger_count::DOUBLE AS passenger_count, trip_distance, ratecodeid::DOUBLE AS ratecodeid,
           store_and_fwd_flag, pulocationid, dolocationid, payment_type::BIGINT AS payment_type,
           fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
           congestion_surcharge, airport_fee::DOUBLE AS airport_fee, file_name AS source_file
    FROM (FROM landed_old UNION ALL BY NAME FROM landed_new)
),
unloaded AS (
    FROM landed ANTI JOIN trips USING (source_file)
    WHERE suffix(source_file, '.parquet')
),
newest_clean AS (
    FROM landed_new
    WHERE try_cast(COLUMNS(['passenger_count', 'trip_distance', 'total_amount']) AS DECIMAL(24, 6)) > 0
      AND payment_type <> 6
)
