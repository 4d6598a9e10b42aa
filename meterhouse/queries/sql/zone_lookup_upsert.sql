WITH listed AS (
    SELECT locationid, min(borough) AS old_borough, true AS is_listed FROM taxi_zone GROUP BY ALL
),
revised AS (
    SELECT DISTINCT ON (locationid) locationid, borough AS new_borough, true AS is_revised
    FROM zone_revisions
    ORDER BY effective_at DESC, revision_id DESC
)
SELECT locationid, old_borough, if(is_revised, new_borough, old_borough) AS borough,
       CASE WHEN is_listed IS NULL THEN 'inserted'
            WHEN borough IS DISTINCT FROM old_borough THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM listed FULL JOIN revised USING (locationid)
WHERE locationid IS NOT NULL
