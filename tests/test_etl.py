import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tripwise.operators.cleaning import clean_trips
from tripwise.plans import etl, inputs
from tripwise.schema import LANDING_COLUMNS
from tripwise.sources.datasets import read_dataset, replace_months
from tripwise.sources.trips import TRIP_TABLES, table_path


@pytest.fixture()
def run_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _sources(d):
    return [table_path(d, t) for t in TRIP_TABLES]


def _rows(df):
    return sorted(map(lambda r: tuple(str(x) for x in r), df.collect()))


def test_landing_refuses_existing_path_and_audits(spark, small_dir, run_dir):
    uri = os.path.join(run_dir, "landing")
    audit = etl.land_files(spark, _sources(small_dir), uri).collect()
    assert all(r.source_rows == r.landed_rows for r in audit)
    assert sum(r.source_rows for r in audit) == inputs.landing(spark, small_dir).count()
    with pytest.raises(FileExistsError):
        etl.land_files(spark, _sources(small_dir), uri)


def test_restart_finishes_only_unfinished_months(spark, small_dir, run_dir):
    zones = inputs.zone_map(spark, small_dir)
    etl.land_files(spark, _sources(small_dir), f"{run_dir}/landing").collect()
    landing = read_dataset(spark, f"{run_dir}/landing")
    months = sorted(r[0] for r in landing.select("source_month").distinct().collect())
    first, crashed = months[:5], months[5]

    # A run that finished five months, then stopped while writing the sixth.
    etl.run_monthly_etl(spark, landing.where(F.col("source_month").isin(first)), zones, f"{run_dir}/c", f"{run_dir}/t")
    partial = clean_trips(landing.where(F.col("source_month") == crashed)).limit(3)
    replace_months(partial.unionByName(partial), f"{run_dir}/c")
    finished_files = sorted(os.listdir(f"{run_dir}/t/source_month={first[0]}"))

    counts = {r.source_month: r for r in etl.run_monthly_etl(spark, landing, zones, f"{run_dir}/c", f"{run_dir}/t").collect()}
    assert sorted(os.listdir(f"{run_dir}/t/source_month={first[0]}")) == finished_files
    assert _rows(read_dataset(spark, f"{run_dir}/c", LANDING_COLUMNS)) == _rows(inputs.cleaned(spark, small_dir))
    assert read_dataset(spark, f"{run_dir}/t").count() == inputs.trusted(spark, small_dir).count()
    for r in counts.values():
        assert r.landing_rows >= r.cleaned_rows >= r.trusted_rows

    # A rerun after success changes nothing.
    again = {r.source_month: r for r in etl.run_monthly_etl(spark, landing, zones, f"{run_dir}/c", f"{run_dir}/t").collect()}
    assert again == counts


def test_restatement_keeps_latest_copies_and_is_idempotent(spark, small_dir, run_dir):
    zones = inputs.zone_map(spark, small_dir)
    etl.land_files(spark, _sources(small_dir), f"{run_dir}/landing").collect()
    etl.run_monthly_etl(spark, read_dataset(spark, f"{run_dir}/landing"), zones, f"{run_dir}/c", f"{run_dir}/t")
    untouched = sorted(os.listdir(f"{run_dir}/landing/source_month=2020-01"))
    months = etl.restate_months(spark, f"{run_dir}/landing", f"{run_dir}/c", f"{run_dir}/t", zones, f"{run_dir}/s1")
    assert months == ["2020-06", "2021-11"]
    assert sorted(os.listdir(f"{run_dir}/landing/source_month=2020-01")) == untouched
    landing = read_dataset(spark, f"{run_dir}/landing")
    per_file = landing.groupBy("source_file").agg(F.countDistinct("landed_at").alias("n")).collect()
    assert all(r.n == 1 for r in per_file)
    assert read_dataset(spark, f"{run_dir}/c").count() == clean_trips(landing).count()
    before = _rows(landing.select(*LANDING_COLUMNS))
    assert etl.restate_months(spark, f"{run_dir}/landing", f"{run_dir}/c", f"{run_dir}/t", zones, f"{run_dir}/s2") == []
    assert _rows(read_dataset(spark, f"{run_dir}/landing", LANDING_COLUMNS)) == before


def test_quarantine_splits_all_rows(spark, small_dir, run_dir):
    landing = inputs.landing(spark, small_dir)
    result = etl.quarantine_trips(spark, landing, inputs.zone_map(spark, small_dir), f"{run_dir}/c", f"{run_dir}/q")
    accepted = read_dataset(spark, f"{run_dir}/c").count()
    assert accepted + result.rejected.count() == landing.count()
    assert accepted == inputs.trusted(spark, small_dir).count()
    totals = result.counts.agg(F.sum("accepted_rows"), F.sum("rejected_rows")).first()
    assert totals[0] + totals[1] == landing.count()
