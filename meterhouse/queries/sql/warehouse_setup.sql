WITH declared AS (
    SELECT row_number() OVER () AS ordinal, column_name,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                ELSE lower(column_type) END AS data_type
    FROM (DESCRIBE trips)
),
filled AS (
    FROM (SELECT count(COLUMNS(*)) FROM trips) UNPIVOT (filled_rows FOR column_name IN (COLUMNS(*)))
)
SELECT ordinal, column_name, data_type, (SELECT count(*) FROM trips) AS table_rows, filled_rows
FROM declared JOIN filled USING (column_name)
