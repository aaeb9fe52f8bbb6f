"""Counts beyond 64 bits, tables stored as folders of part files, and jobs that keep no row or stop half-way."""

import os

import pytest
from pyspark.sql import functions as F

from tripwise.operators import evaluation
from tripwise.operators.cleaning import clean_trips
from tripwise.operators.evaluation import area_under_roc
from tripwise.operators.features import trip_features
from tripwise.plans import etl, inputs, landing
from tripwise.schema import LANDING_COLUMNS
from tripwise.sources.datasets import read_dataset, write_new_dataset


def test_area_under_roc_with_billions_per_class(spark, monkeypatch):
    per_score = spark.createDataFrame(
        [(0.9, 5_000_000_000, 0, 5_000_000_000), (0.1, 0, 5_000_000_000, 5_000_000_000)],
        "score double, pos long, neg long, cum_pos long",
    )
    monkeypatch.setattr(evaluation, "_ranked_scores", lambda *args: per_score)
    assert area_under_roc(per_score).first()["auc"] == 1.0


def _part_files(spark, small_dir, folder):
    for table in ("fhv_trips", "fhv_trips_legacy", "borough_zones"):
        rows = spark.read.parquet(os.path.join(small_dir, f"{table}.parquet"))
        rows.repartition(3).write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


def test_no_surviving_row_gives_an_empty_table(spark, small_dir, tmp_path):
    for table in ("fhv_trips", "fhv_trips_legacy", "borough_zones"):
        rows = spark.read.parquet(os.path.join(small_dir, f"{table}.parquet"))
        rows = rows if table == "borough_zones" else rows.where("pickup_datetime is null")
        rows.write.parquet(str(tmp_path / f"{table}.parquet"))
    assert landing.clean_trips(spark, str(tmp_path)).count() == 0
    assert landing.trip_features(spark, str(tmp_path)).count() == 0


def test_restatement_can_be_stopped_and_rerun(spark, small_dir, tmp_path, monkeypatch):
    """The latest copy of a file has one valid row, or none, where the first copy had others."""
    rows = spark.read.parquet(os.path.join(small_dir, "fhv_trips.parquet")).select(*LANDING_COLUMNS)
    valid = trip_features(clean_trips(rows), inputs.zone_map(spark, small_dir)).select("source_file").distinct().limit(1)
    name = valid.first()[0]
    first = rows.where(F.col("source_file") == name).withColumn("landed_at", F.expr("timestamp_ntz'2024-01-01 00:00:00'"))
    latest = first.limit(5).withColumn("landed_at", F.expr("timestamp_ntz'2024-02-01 00:00:00'"))
    latest = latest.withColumn("pickup_datetime", F.lit(None).cast("timestamp_ntz"))
    landed, cleaned, trusted, staging = (str(tmp_path / x) for x in ("landing", "cleaned", "trusted", "staging"))
    zones = inputs.zone_map(spark, small_dir)
    write_new_dataset(first.unionByName(latest), landed)
    write_new_dataset(clean_trips(first), cleaned)
    write_new_dataset(trip_features(clean_trips(first), zones), trusted)
    write = etl.replace_months
    for stop_after in (1, 2):
        calls = []

        def stopping(df, uri, months=None):
            if len(calls) == stop_after:
                raise InterruptedError("stopped by the test")
            calls.append(uri)
            write(df, uri, months)

        monkeypatch.setattr(etl, "replace_months", stopping)
        with pytest.raises(InterruptedError):
            etl.restate_months(spark, landed, cleaned, trusted, zones, staging)
    monkeypatch.setattr(etl, "replace_months", write)
    assert len(etl.restate_months(spark, landed, cleaned, trusted, zones, staging)) == 1
    assert [read_dataset(spark, uri).count() for uri in (landed, cleaned, trusted)] == [5, 0, 0]
    assert etl.restate_months(spark, landed, cleaned, trusted, zones, staging) == []
