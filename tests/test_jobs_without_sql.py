"""Jobs whose results are not fixed exactly, checked against brute force or their laws."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tripwise.plans import inputs, model, profiles, reports
from tripwise.sources.trips import CURRENT_TABLE, LEGACY_TABLE, table_path


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


def _within_rank(values, v, q, tol):
    """v is a value whose rank among values is within tol * n of q * n."""
    arr = np.sort(np.array(values))
    n = len(arr)
    lo, hi = np.searchsorted(arr, v, "left"), np.searchsorted(arr, v, "right")
    return lo - tol * n <= q * n <= hi + tol * n


def test_approx_miles_quantiles_rank_error(spark, tables):
    got = reports.approx_miles_quantiles(spark, tables).collect()
    miles = {}
    for r in inputs.cleaned(spark, tables).select(
        F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1).alias("m"), "trip_miles"
    ).collect():
        miles.setdefault(r.m, []).append(r.trip_miles)
    assert len(got) == 9 * len(miles)
    for r in got:
        assert _within_rank(miles[r.source_month], r.value, r.q, 0.01)


def test_approx_wait_percentiles_rank_error(spark, tables):
    waits, counts = {}, {}
    for r in inputs.trusted(spark, tables).select("hvfhs_company", "wait_minutes").collect():
        counts[r.hvfhs_company] = counts.get(r.hvfhs_company, 0) + 1
        if r.wait_minutes is not None and not math.isnan(r.wait_minutes):
            waits.setdefault(r.hvfhs_company, []).append(r.wait_minutes)
    for r in reports.approx_wait_percentiles(spark, tables).collect():
        assert r.trips == counts[r.hvfhs_company]
        assert _within_rank(waits[r.hvfhs_company], r.p50_wait_minutes, 0.5, 0.01)
        assert _within_rank(waits[r.hvfhs_company], r.p90_wait_minutes, 0.9, 0.01)


def test_approx_distinct_routes_within_five_percent(spark, tables):
    exact = {
        r[0]: r[1]
        for r in inputs.landing(spark, tables)
        .where("PULocationID IS NOT NULL AND DOLocationID IS NOT NULL")
        .groupBy(F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1))
        .agg(F.countDistinct("PULocationID", "DOLocationID"))
        .collect()
    }
    got = {r.source_month: r.distinct_routes for r in reports.approx_distinct_routes(spark, tables).collect()}
    assert got.keys() == exact.keys()
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n


def test_schema_drift_matches_the_file_footers(spark, tables):
    def spark_names(path):
        df = spark.read.parquet(path)
        return {f.name: (i + 1, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)}

    cur, old = spark_names(table_path(tables, CURRENT_TABLE)), spark_names(table_path(tables, LEGACY_TABLE))
    assert list(cur) == pq.read_schema(table_path(tables, CURRENT_TABLE)).names
    rows = {r.column_name: r for r in profiles.schema_drift_report(spark, tables).collect()}
    assert rows.keys() == cur.keys() | old.keys()
    for name, r in rows.items():
        assert (r.current_position, r.current_type) == cur.get(name, (None, None))
        assert (r.legacy_position, r.legacy_type) == old.get(name, (None, None))
        assert r.same_type == (name in cur and name in old and cur[name][1] == old[name][1])
    assert rows["PULocationID"].same_type is False


def test_fitted_coefficients_reproduce_the_probabilities(spark, tables):
    coef = model.tip_model_fit(spark, tables).collect()
    intercept = [r.coefficient for r in coef if r.term == "intercept"][0]
    w = np.array([r.coefficient for r in sorted((r for r in coef if r.slot is not None), key=lambda r: r.slot)])
    tm = model.tip_model(spark, tables)
    scored = tm.model.transform(model._holdout(spark, tables)).select(
        vector_to_array("features").alias("x"), vector_to_array("probability")[1].alias("p")
    )
    for r in scored.limit(200).collect():
        z = float(np.dot(w, np.array(r.x))) + intercept
        assert 1.0 / (1.0 + math.exp(-z)) == pytest.approx(r.p, abs=1e-9)


def test_model_report_has_every_section(spark, tables):
    sections = {r[0]: r[1] for r in model.model_report(spark, tables).groupBy("section").count().collect()}
    assert sections["confusion_matrix"] == 4 and sections["cross_validation"] == 6
    assert sections["best_model_params"] == 7 and sections["correlation"] == 64
    assert {"holdout_metrics", "roc_fpr", "roc_tpr", "rides_by_month", "rides_by_borough"} <= sections.keys()
