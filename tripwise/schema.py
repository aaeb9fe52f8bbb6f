"""Declared schemas and column lists of the trip data as it moves through the zones."""

from pyspark.sql import types as T

# The landing layout: the current monthly file layout, column order included. Older files carry the
# same names in another order and 32-bit location ids; they are read under this schema by name.
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("hvfhs_license_num", T.StringType()),
        T.StructField("dispatching_base_num", T.StringType()),
        T.StructField("originating_base_num", T.StringType()),
        T.StructField("request_datetime", T.TimestampNTZType()),
        T.StructField("on_scene_datetime", T.TimestampNTZType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("trip_miles", T.DoubleType()),
        T.StructField("trip_time", T.LongType()),
        T.StructField("base_passenger_fare", T.DoubleType()),
        T.StructField("tolls", T.DoubleType()),
        T.StructField("bcf", T.DoubleType()),
        T.StructField("sales_tax", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
        T.StructField("tips", T.DoubleType()),
        T.StructField("driver_pay", T.DoubleType()),
        T.StructField("shared_request_flag", T.StringType()),
        T.StructField("shared_match_flag", T.StringType()),
        T.StructField("access_a_ride_flag", T.StringType()),
        T.StructField("wav_request_flag", T.StringType()),
        T.StructField("wav_match_flag", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)
LANDING_COLUMNS = [f.name for f in LANDING_SCHEMA.fields]

TIMESTAMP_COLUMNS = ["request_datetime", "on_scene_datetime", "pickup_datetime", "dropoff_datetime"]

# Partition column of every zone dataset: the YYYY-MM in the landed file's name.
MONTH_PARTITION = "source_month"

# Columns of the trusted zone, in order.
TRUSTED_COLUMNS = [
    "trip_miles",
    "trip_time",
    "base_passenger_fare",
    "tips",
    "driver_pay",
    "shared_match_flag",
    "source_file",
    "landed_at",
    "congestion_surcharge_flag",
    "tolls_flag",
    "airport_fee_flag",
    "hvfhs_company",
    "PULocationBorough",
    "DOLocationBorough",
    "day_of_month",
    "day_type",
    "month",
    "year",
    "request_hour",
    "wait_minutes",
]

LABELLED_COLUMNS = TRUSTED_COLUMNS + ["label20", "label"]

# Model inputs: string categories (indexed, then one-hot), integer calendar fields (one-hot on their
# raw values) and the numeric features appended after the one-hot blocks.
CATEGORY_COLUMNS = [
    "shared_match_flag",
    "congestion_surcharge_flag",
    "tolls_flag",
    "airport_fee_flag",
    "hvfhs_company",
    "PULocationBorough",
    "DOLocationBorough",
    "day_type",
]
CALENDAR_COLUMNS = ["day_of_month", "month", "year", "request_hour"]
NUMERIC_FEATURES = ["trip_miles", "trip_time", "base_passenger_fare", "wait_minutes"]

# The numeric columns whose pairwise correlation the report shows.
CORRELATION_COLUMNS = [
    "trip_miles",
    "trip_time",
    "base_passenger_fare",
    "tips",
    "day_of_month",
    "month",
    "request_hour",
    "wait_minutes",
]
