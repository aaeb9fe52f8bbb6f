import datetime as dt

from pyspark.sql import functions as F

from tripwise.functions import (
    company_name,
    day_type,
    epoch_micros,
    fee_flag,
    good_tip_label,
    source_month,
    trip_minutes,
    wait_seconds,
    whole_miles,
)


def _col(spark, values, dtype, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_trip_minutes(spark):
    assert _col(spark, [90, None], "bigint", trip_minutes) == [1.5, None]


def test_whole_miles_truncates_and_fills(spark):
    assert _col(spark, [2.7, -2.7, None, float("nan")], "double", whole_miles) == [2, -2, 0, 0]


def test_fee_flag(spark):
    assert _col(spark, [0.01, 0.0, -1.0, None, float("nan")], "double", fee_flag) == ["Y", "N", "N", "N", "Y"]


def test_company_name_is_exact(spark):
    got = _col(spark, ["HV0003", "hv0003", "HV0009", None, " HV0003", "HV0002"], "string", company_name)
    assert got == ["Uber", "N/A", "N/A", "N/A", "N/A", "Juno"]


def test_day_type(spark):
    # 2024-01-07 is a Sunday.
    days = [dt.datetime(2024, 1, 7 + d) for d in range(7)] + [None]
    got = _col(spark, days, "timestamp_ntz", day_type)
    assert got == ["Weekend"] + ["Weekday"] * 5 + ["Weekend", "Weekend"]


def test_calendar_fields_come_from_request(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 12, 31, 23, 59),)], "r timestamp_ntz")
    row = df.select(F.month("r"), F.year("r"), F.hour("r")).first()
    assert tuple(row) == (12, 2019, 23)


def test_wait_cuts_each_timestamp_to_whole_seconds(spark):
    rows = [
        (dt.datetime(2024, 1, 1, 0, 0, 0, 900000), dt.datetime(2024, 1, 1, 0, 0, 1, 100000)),
        (dt.datetime(2024, 1, 1, 0, 1, 0), dt.datetime(2024, 1, 1, 0, 0, 30)),
        (None, dt.datetime(2024, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "req timestamp_ntz, arr timestamp_ntz")
    assert [r[0] for r in df.select(wait_seconds("req", "arr")).collect()] == [1, -30, None]


def test_good_tip_label(spark):
    rows = [(10.0, 2.0), (10.0, 1.99), (12.0, 2.40), (0.0, 0.0), (-5.0, 0.0), (None, 3.0), (10.0, None)]
    df = spark.createDataFrame([(i, f, t) for i, (f, t) in enumerate(rows)], "i int, fare double, tip double")
    got = [r[0] for r in df.orderBy("i").select(good_tip_label("tip", "fare")).collect()]
    assert got == [1.0, 0.0, 0.0, 1.0, 1.0, 0.0, 0.0]


def test_source_month(spark):
    got = _col(spark, ["fhvhv_tripdata_2020-06.parquet", "no month here", None], "string", source_month)
    assert got == ["2020-06", None, None]


def test_epoch_micros_in_a_zone_that_skips_an_hour(spark):
    """2:30 on 2022-03-13 doesn't exist in New York, but is a wall-clock time like any other."""
    epoch = dt.datetime(1970, 1, 1)
    times = [dt.datetime(2022, 3, 13, 2, 30, 0, 7), dt.datetime(1969, 12, 31, 23, 59, 59, 999_999), dt.datetime(2, 2, 2), epoch, None]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in spark.createDataFrame([(t,) for t in times], "at timestamp_ntz").select(epoch_micros("at")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [t and (t - epoch) // dt.timedelta(microseconds=1) for t in times]
