SELECT count(*) AS raw_count,
       count(*) FILTER (is_clean) AS transformed_count,
       raw_count - transformed_count AS filtered_out,
       round_even(10000 * filtered_out / greatest(raw_count, 1), 0) / 100 AS filter_pct
FROM checked
