SELECT * EXCLUDE (source_month, trip) FROM labelled
