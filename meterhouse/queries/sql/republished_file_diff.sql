SELECT * EXCLUDE (is_loaded),
       count(*) FILTER (is_loaded) AS loaded_copies,
       count(*) FILTER (NOT is_loaded) AS landed_copies
FROM (
    SELECT *, true AS is_loaded FROM trips SEMI JOIN landed USING (source_file)
    UNION ALL
    SELECT *, false FROM landed SEMI JOIN trips USING (source_file)
)
GROUP BY ALL
HAVING loaded_copies <> landed_copies
