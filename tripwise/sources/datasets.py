"""The zone datasets (landing, cleaned, trusted, scored, quarantine): Parquet partitioned by file
month, so a month can be read alone (partition pruning) and replaced alone (dynamic overwrite)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.functions import source_month
from tripwise.schema import MONTH_PARTITION
from tripwise.storage import path_exists, require_absent


def _partitioned(df: DataFrame) -> DataFrame:
    if MONTH_PARTITION not in df.columns:
        df = df.withColumn(MONTH_PARTITION, source_month("source_file"))
    return df


def _for_write(df: DataFrame) -> DataFrame:
    """Cluster rows by month before a partitioned write, so each month lands in a few large files
    rather than one small file per task. Adaptive execution splits a month that holds a large
    share of the rows into several tasks and merges small months."""
    if df.isStreaming:
        return _partitioned(df)
    return _partitioned(df).hint("rebalance", MONTH_PARTITION)


def write_new_dataset(df: DataFrame, uri: str) -> None:
    """Write a new month-partitioned dataset; fail, before any work, if the path exists."""
    require_absent(df.sparkSession, uri)
    _for_write(df).write.mode("errorifexists").partitionBy(MONTH_PARTITION).parquet(uri)


def replace_months(df: DataFrame, uri: str, months: list[str] | None = None) -> None:
    """Write df's months into a dataset, replacing only those month partitions.

    Months absent from df are left untouched (dynamic partition overwrite), except those named in
    months, which are overwritten with no rows."""
    (
        _for_write(df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(MONTH_PARTITION)
        .parquet(uri)
    )
    if months:
        filled = {row[0] for row in month_counts(df, "rows").collect()}
        nothing = _partitioned(df).drop(MONTH_PARTITION).limit(0)
        for month in sorted(set(months) - filled):
            nothing.write.mode("overwrite").parquet(f"{uri}/{MONTH_PARTITION}={month}")


def read_dataset(
    spark: SparkSession,
    uri: str,
    columns: list[str] | None = None,
    months: list[str] | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read a zone dataset, optionally only some months (pruned at listing time).

    With a schema, a dataset that holds no rows yet (or does not exist) reads as an empty table
    instead of failing, as a stream's output does before any file has arrived."""
    if schema is not None:
        full = T.StructType([*schema.fields, T.StructField(MONTH_PARTITION, T.StringType())])
        if not path_exists(spark, uri):
            df = spark.createDataFrame([], full)
        else:
            df = spark.read.schema(full).parquet(uri)
    else:
        df = spark.read.parquet(uri)
    if months is not None:
        df = df.where(F.col(MONTH_PARTITION).isin(months))
    return df.select(*columns) if columns else df


def month_counts(df: DataFrame, name: str) -> DataFrame:
    """Rows per file month, as (source_month, <name>)."""
    return _partitioned(df).groupBy(MONTH_PARTITION).agg(F.count(F.lit(1)).alias(name))
