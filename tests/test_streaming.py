import os
import shutil
import tempfile

from pyspark.sql import functions as F

from tripwise.plans import inputs
from tripwise.schema import LANDING_COLUMNS
from tripwise.sources.datasets import read_dataset
from tripwise.sources.trips import CURRENT_TABLE, LEGACY_TABLE, table_path
from tripwise.streaming import jobs
from tripwise.sources.trips import TRIP_FILE_PATTERN
from tripwise.streaming.sources import instant_wall_clock, wall_clock_instant
from tripwise.streaming.sources import landed_file_stream as _stream


def landed_file_stream(spark, folder):
    return _stream(spark, folder, TRIP_FILE_PATTERN, files_per_trigger=1)


def _rows(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def test_restarted_stream_neither_loses_nor_repeats_rows(spark, small_dir):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = os.path.join(run, "landed")
    os.makedirs(source)
    out, ck = os.path.join(run, "cleaned"), os.path.join(run, "checkpoint")

    # The older file arrives first; the job stops; the newer file arrives; the job restarts.
    shutil.copy(table_path(small_dir, LEGACY_TABLE), os.path.join(source, f"{LEGACY_TABLE}.parquet"))
    jobs.append_by_month(jobs.clean_stream(landed_file_stream(spark, source)), out, ck).awaitTermination()
    shutil.copy(table_path(small_dir, CURRENT_TABLE), os.path.join(source, f"{CURRENT_TABLE}.parquet"))
    jobs.append_by_month(jobs.clean_stream(landed_file_stream(spark, source)), out, ck).awaitTermination()
    # A restart with nothing new adds nothing.
    jobs.append_by_month(jobs.clean_stream(landed_file_stream(spark, source)), out, ck).awaitTermination()

    assert _rows(read_dataset(spark, out, LANDING_COLUMNS)) == _rows(inputs.cleaned(spark, small_dir))


def test_running_counts_equal_batch_counts(spark, small_dir):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stream = jobs.rides_by_year_month_stream(landed_file_stream(spark, small_dir), inputs.zone_map(spark, small_dir))
    jobs.publish_changelog(stream, f"{run}/counts", f"{run}/ck").awaitTermination()
    got = jobs.current_values(spark, f"{run}/counts", ["year", "month"], ["trips"])
    want = inputs.trusted(spark, small_dir).groupBy("year", "month").count()
    assert _rows(got) == _rows(want)


def test_running_counts_survive_a_restart(spark, small_dir):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = os.path.join(run, "landed")
    os.makedirs(source)
    zones = inputs.zone_map(spark, small_dir)

    def run_once():
        stream = jobs.rides_by_year_month_stream(landed_file_stream(spark, source), zones)
        jobs.publish_changelog(stream, f"{run}/counts", f"{run}/ck").awaitTermination()

    shutil.copy(table_path(small_dir, LEGACY_TABLE), os.path.join(source, f"{LEGACY_TABLE}.parquet"))
    run_once()
    shutil.copy(table_path(small_dir, CURRENT_TABLE), os.path.join(source, f"{CURRENT_TABLE}.parquet"))
    run_once()
    run_once()
    got = jobs.current_values(spark, f"{run}/counts", ["year", "month"], ["trips"])
    want = inputs.trusted(spark, small_dir).groupBy("year", "month").count()
    assert _rows(got) == _rows(want)


def test_stream_with_no_files_yet_reads_empty(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = os.path.join(run, "landed")
    os.makedirs(source)
    stream = jobs.clean_stream(landed_file_stream(spark, source))
    jobs.append_by_month(stream, f"{run}/cleaned", f"{run}/ck").awaitTermination()
    out = read_dataset(spark, f"{run}/cleaned", LANDING_COLUMNS, schema=stream.schema)
    assert out.count() == 0 and out.columns == LANDING_COLUMNS


def test_event_time_keeps_an_hour_that_the_session_time_zone_skips(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        at = spark.sql("SELECT timestamp_ntz'2021-03-14 02:30:00' AS at")
        row = at.select(F.unix_micros(wall_clock_instant("at")), F.hour(instant_wall_clock(wall_clock_instant("at")))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row) == (1_615_689_000_000_000, 2)
