SELECT 'trips' AS relation_name, count(*) AS row_count FROM trips
UNION ALL SELECT 'cleaned_and_filtered', count(*) FROM clean
UNION ALL SELECT 'rejected_trips', count(*) FROM checked WHERE NOT is_clean
UNION ALL SELECT 'trips_ml_data', count(*) FROM training
