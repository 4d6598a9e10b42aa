SELECT DISTINCT * EXCLUDE (source_file) FROM clean
