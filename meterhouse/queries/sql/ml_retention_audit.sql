SELECT *, round_even(10000 * ml_count / greatest(source_count, 1), 0) / 100 AS kept_pct
FROM (SELECT (SELECT count(*) FROM clean) AS source_count, (SELECT count(*) FROM training) AS ml_count)
