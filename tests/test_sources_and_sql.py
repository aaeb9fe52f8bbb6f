import datetime as dt

from tripwise.functions import request_time
from tripwise.functions.sql import register_sql_functions
from tripwise.operators.reports import preview_rows
from tripwise.plans import inputs, landing


def test_file_manifest_lists_every_landed_month(spark, small_dir):
    manifest = landing.file_manifest(spark, small_dir)
    months = {r.source_month for r in manifest.collect()}
    want = {r[0] for r in inputs.landing(spark, small_dir).selectExpr("regexp_extract(source_file, '(\\\\d{4}-\\\\d{2})', 1)").distinct().collect()}
    assert months == want
    assert manifest.where("bytes <= 0").count() == 0


def test_sql_functions_follow_the_column_rules(spark):
    register_sql_functions(spark)
    row = spark.sql(
        "SELECT day_type(1) a, day_type(3) b, day_type(NULL) c, fee_flag(CAST('NaN' AS DOUBLE)) d, "
        "fee_flag(NULL) e, company_name('HV0005') f, company_name('hv0005') g, good_tip_label(2.40D, 12.0D) h"
    ).first()
    assert tuple(row) == ("Weekend", "Weekday", "Weekend", "Y", "N", "Lyft", "N/A", 0.0)


def test_request_time_keeps_fractional_seconds(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 1, 7, 5, 3, 250000),)], "t timestamp_ntz")
    assert df.select(request_time("t")).first()[0] == "07:05:03.25"


def test_preview_is_repeatable_with_a_key(spark, small_dir):
    trusted = inputs.trusted(spark, small_dir)
    a = preview_rows(trusted, 5, ["landed_at", "trip_miles", "trip_time", "base_passenger_fare"]).collect()
    b = preview_rows(trusted.repartition(5), 5, ["landed_at", "trip_miles", "trip_time", "base_passenger_fare"]).collect()
    assert len(a) == 5 and [r.landed_at for r in a] == [r.landed_at for r in b]
