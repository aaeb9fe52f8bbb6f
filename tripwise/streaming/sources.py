"""Streams of landed trip files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.functions import epoch_micros
from tripwise.schema import LANDING_COLUMNS, LANDING_SCHEMA


def landed_file_stream(
    spark: SparkSession,
    source_dir: str,
    pattern: str = "*.parquet",
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Trip files arriving in source_dir as a stream, read by column name under the landing
    schema (older files' 32-bit ids widen to BIGINT). The pattern names files of source_dir or
    folders of part files in it. Each micro-batch takes at most files_per_trigger new files (all
    new files when None)."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{pattern}").select(*LANDING_COLUMNS)


def landed_file_count(spark: SparkSession, source_dir: str, pattern: str = "*.parquet") -> int:
    """How many files landed_file_stream finds now; none is opened."""
    return len(spark.read.schema(LANDING_SCHEMA).parquet(f"{source_dir.rstrip('/')}/{pattern}").inputFiles())


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())


def wall_clock_instant(ts: str | Column) -> Column:
    """A wall-clock timestamp as the instant with the same reading in UTC. Watermarks need
    instants; this keeps event time independent of the session time zone."""
    return F.timestamp_micros(epoch_micros(ts))


def instant_wall_clock(ts: str | Column) -> Column:
    """The inverse of wall_clock_instant."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_add("MICROSECOND", F.unix_micros(col), _epoch_ntz())
