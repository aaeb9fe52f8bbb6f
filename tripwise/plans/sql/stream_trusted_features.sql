SELECT * EXCLUDE (source_month, trip) FROM trusted
