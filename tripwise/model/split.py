"""Repeatable row assignment for hold-out splits and cross-validation folds.

Trips have no key, so a row is assigned by a seeded hash of all its values: the same rows and seed
always give the same assignment, whatever the partitioning, ordering or run. Identical rows land
together, which keeps repeated rows from straddling training and hold-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT_BUCKETS = 10_000


def row_hash(df: DataFrame, seed: int, salt: str, columns: list[str] | None = None) -> Column:
    cols = columns or df.columns
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), *[F.col(f"`{c}`") for c in cols])


def train_test_split(df: DataFrame, train_fraction: float = 0.7, seed: int = 42) -> DataFrame:
    """Add is_train: about train_fraction of rows are training rows; the rest are hold-out."""
    bucket = F.pmod(row_hash(df, seed, "split"), F.lit(SPLIT_BUCKETS))
    return df.withColumn("is_train", bucket < F.lit(int(round(train_fraction * SPLIT_BUCKETS))))


def with_folds(df: DataFrame, folds: int = 3, seed: int = 42, columns: list[str] | None = None) -> DataFrame:
    """Add fold, an integer in [0, folds): disjoint folds that together cover every row."""
    return df.withColumn("fold", F.pmod(row_hash(df, seed, "fold", columns), F.lit(folds)).cast("int"))


def dealt_evenly(df: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """The same rows in partitions of about equal size.

    Landed files hold whole months, so the rows of a year all come from a few scan tasks, and costly
    steps after the scan would keep only as many cores busy. The number of partitions is fixed, two for
    each core, as Spark would else join the narrow rows into a few partitions again. It is never below the
    number of tasks that read source, so that no partition grows with the input. Counting these runs the
    shuffles of a table, so name the table that was read where df comes from any."""
    read = df if source is None else source
    tasks = max(2 * df.sparkSession.sparkContext.defaultParallelism, read.rdd.getNumPartitions())
    return df.repartition(tasks, row_hash(df, 0, "deal"))
