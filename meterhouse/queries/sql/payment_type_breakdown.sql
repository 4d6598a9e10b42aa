SELECT payment_type,
       MAP {1: 'Credit card', 2: 'Cash', 3: 'No charge', 4: 'Dispute', 5: 'Unknown'}[payment_type] AS payment_label,
       count(*) AS total_trips,
       round(sum(100 * tip) / count(tip)) / 100 AS avg_tip,
       round(sum(total), 2)::DOUBLE AS total_revenue,
       round(10000 * count(*) / (SELECT count(*) FROM clean)) / 100 AS pct_of_trips
FROM priced
GROUP BY payment_type
