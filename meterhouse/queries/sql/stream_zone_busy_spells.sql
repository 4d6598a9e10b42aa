WITH gaps AS (
    SELECT *, pickup > lag(pickup) OVER (PARTITION BY pulocationid ORDER BY pickup) + INTERVAL 15 MINUTE AS opens
    FROM priced
    WHERE pickup IS NOT NULL AND pulocationid IS NOT NULL
)
SELECT pulocationid, min(pickup) AS spell_start, max(pickup) AS spell_end,
       count(*) AS total_trips, sum(total)::DOUBLE AS total_revenue
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY pulocationid ORDER BY pickup) AS spell FROM gaps)
GROUP BY pulocationid, spell
