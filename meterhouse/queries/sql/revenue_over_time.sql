SELECT trip_date,
       round(sum(fare), 2)::DOUBLE AS total_fare,
       round(sum(tip), 2)::DOUBLE AS total_tips,
       round(sum(try_cast(tolls_amount AS DECIMAL(24, 6))), 2)::DOUBLE AS total_tolls,
       round(sum(try_cast(congestion_surcharge AS DECIMAL(24, 6))), 2)::DOUBLE AS total_congestion,
       round(sum(try_cast(airport_fee AS DECIMAL(24, 6))), 2)::DOUBLE AS total_airport_fee,
       round(sum(total), 2)::DOUBLE AS total_revenue,
       count(*) AS total_trips
FROM priced
GROUP BY ALL
