SELECT bucket, count(*) AS total_trips, min(total_amount) AS min_total, max(total_amount) AS max_total,
       sum(total)::DOUBLE AS total_revenue,
       sum(sum(total)) OVER (ORDER BY bucket) / sum(sum(total)) OVER () AS cumulative_share
FROM (
    SELECT *, 100 * (row_number() OVER (ORDER BY total_amount) - 1) // count(*) OVER () + 1 AS bucket FROM priced
)
GROUP BY bucket
