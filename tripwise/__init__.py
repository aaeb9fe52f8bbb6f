"""tripwise: Spark-native analytics for ride-hailing trip records.

Monthly trip files are landed, profiled, cleaned and turned into trusted feature rows; reports
count and correlate trips; a logistic regression predicts whether a tip reaches 20% of the fare.
Every step is a DataFrame or MLlib transformation, so it runs unchanged from a laptop to a cluster.

Layout:
    functions/  Column expressions (fee flags, calendar fields, waits, labels, missing tests)
    sources/    Readers and writers of the landed trip files, zipped archives and datasets
    operators/  DataFrame operators: cleaning, zone lookups, features, profiling, reports,
                order statistics and classifier evaluation
    model/      The good-tip model: encoders, split, cross-validation, scoring
    plans/      Whole jobs that read a folder of tables and return one result DataFrame
    streaming/  The same rules run as Structured Streaming jobs over arriving files
"""

__version__ = "0.1.0"
