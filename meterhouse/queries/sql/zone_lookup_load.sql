WITH split AS (
    SELECT line_no,
           [if(prefix(field, '"'), replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'), field)
            FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1)] AS fields
    FROM zone_csv
    WHERE trim(line_text, ' ') <> ''
),
verdicts AS (
    SELECT *, CASE WHEN len(fields) <> 4 THEN 'field_count'
                   WHEN NOT regexp_full_match(fields[1], ' *[0-9]{1,18} *') THEN 'bad_id' END AS reject_reason
    FROM split
    WHERE lower(fields[1]) <> 'locationid'
)
SELECT line_no,
       if(reject_reason IS NULL, try_cast(fields[1] AS BIGINT), NULL) AS locationid,
       if(reject_reason IS NULL, nullif(fields[2], ''), NULL) AS borough,
       reject_reason
FROM verdicts
