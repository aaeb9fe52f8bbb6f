import pytest

from tripwise.operators.profiling import boxplot_outliers, boxplot_stats, profile_describe
from tripwise.plans import profiles
from tripwise.storage import shared_root


def test_describe_ignores_null_and_nan(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0, 4.0, None, float("nan")]], "x double")
    r = profile_describe(df).first()
    assert r["count"] == 4
    assert (r["mean"], r["std"], r["q1"], r["median"], r["q3"]) == pytest.approx((2.5, 1.290994, 1.75, 2.5, 3.25), abs=1e-6)
    assert (r["min"], r["max"]) == (1.0, 4.0)


def test_describe_empty_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    r = profile_describe(df).first()
    assert r["count"] == 0 and r["mean"] is None and r["q1"] is None and r["std"] is None


def test_box_plot_numbers(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 3, 4, 100]], "whole_miles bigint")
    r = boxplot_stats(df).first()
    assert (r.q1, r.median, r.q3, r.lower_whisker, r.upper_whisker) == (2.0, 3.0, 4.0, 1, 4)
    assert [tuple(x) for x in boxplot_outliers(df).collect()] == [(100, 1)]


def test_month_profile_writes_its_other_tables(spark, small_dir):
    profiles.eda_month_profile(spark, small_dir)
    run = f"{shared_root(spark)}/tripwise/eda_month_profile/*"
    missing = spark.read.parquet(f"{run}/rows_with_missing").first()
    assert 0 < missing["rows_with_missing"] <= missing["rows"]
    assert spark.read.parquet(f"{run}/box_plot").first() == profiles.boxplot_stats(spark, small_dir).first()
