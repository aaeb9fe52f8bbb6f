SELECT * EXCLUDE (source_month) FROM cleaned
