WITH winning AS (
    SELECT DISTINCT ON (locationid, effective_at) * FROM zone_revisions ORDER BY revision_id DESC
)
SELECT trip_month, pickup_borough, if(revision_id IS NULL, pickup_borough, borough) AS restated_borough,
       count(*) AS total_trips, sum(total)::DOUBLE AS total_revenue
FROM located ASOF LEFT JOIN winning ON pulocationid = locationid AND pickup >= effective_at
GROUP BY ALL
