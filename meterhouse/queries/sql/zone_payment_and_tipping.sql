SELECT pulocationid, count(*) AS total_trips,
       avg((payment_type = 1)::INT) AS card_share,
       avg((payment_type = 2)::INT) AS cash_share,
       count(*) FILTER (measured) AS measured_trips,
       avg((tip > 0)::INT) FILTER (measured) AS tipped_share,
       sum(tip) FILTER (measured) / sum(fare) FILTER (measured) AS tip_rate,
       median(tip_amount / fare_amount) FILTER (measured) AS median_tip_rate
FROM (SELECT *, payment_type = 1 AND fare > 0 AND tip IS NOT NULL AS measured FROM priced)
GROUP BY ALL
