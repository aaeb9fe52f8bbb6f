"""Work that is dealt out evenly, whatever the files hold, and column profiles that rank few values."""

import pytest
from pyspark.sql import functions as F

from tripwise.model import encoding
from tripwise.model.split import dealt_evenly
from tripwise.operators import profiling
from tripwise.plans import inputs, model


@pytest.fixture
def every_task(spark):
    """Keeps small partitions apart."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    yield
    spark.conf.unset(setting)


def _busiest_share(df):
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_rows_from_one_task_are_assembled_by_many(spark, small_dir, every_task):
    one_task = inputs.labelled_training_year(spark, small_dir).coalesce(1)
    assert _busiest_share(encoding.assemble_features(one_task)) < 0.3


@pytest.fixture
def few_tasks(spark):
    """Lets Spark join small partitions up to their advised size, even if cores stay idle."""
    setting = "spark.sql.adaptive.coalescePartitions.parallelismFirst"
    spark.conf.set(setting, "false")
    yield
    spark.conf.unset(setting)


def test_dealt_rows_are_not_joined_again(spark, few_tasks):
    rows = spark.range(0, 10_000, 1, 3)
    dealt = dealt_evenly(rows)
    assert _busiest_share(dealt.localCheckpoint()) < 0.1
    assert dealt_evenly(spark.range(0, 10_000, 1, 50)).rdd.getNumPartitions() == 50


def test_profile_ranks_only_values_near_the_quartiles(spark, monkeypatch):
    ranked = []
    rank = profiling.quantiles_from_bands

    def watched(data, bands, below, band, *more):
        ranked.append(band.agg(F.sum("n")).first()[0])
        return rank(data, bands, below, band, *more)

    monkeypatch.setattr(profiling, "quantiles_from_bands", watched)
    rows = spark.range(20_001).select(F.col("id").alias("a"), (-F.col("id") / 2).alias("b"), F.lit(None).cast("double").alias("c"))
    found = {r["column_name"]: (r["count"], r["q1"], r["median"], r["q3"]) for r in profiling.profile_describe(rows).collect()}
    assert found == {"a": (20_001, 5000.0, 10_000.0, 15_000.0), "b": (20_001, -7500.0, -5000.0, -2500.0), "c": (0, None, None, None)}
    assert ranked[0] < 0.05 * 2 * 20_001


def test_profile_of_a_table_without_rows(spark):
    rows = spark.range(0).select("id", F.lit(1.5).alias("x"))
    assert sorted(tuple(r) for r in profiling.profile_describe(rows).select("column_name", "count", "median").collect()) == [("id", 0, None), ("x", 0, None)]
