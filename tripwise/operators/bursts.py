"""Runs of requests that follow each other closely at a location.

Requests are dealt by location and block of time, so the busiest location is many tasks. Each block
gives its own runs. Only a block's first and last run can go on in another block, so only those are
put side by side by location."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwise.functions import epoch_micros

#: Rows equal in these columns are one request.
REQUEST_COLUMNS = ["hvfhs_license_num", "PULocationID", "DOLocationID", "request_datetime"]
BLOCK_MINUTES = 24 * 60
_MINUTE = 60_000_000


def _joined(runs: DataFrame, keys: list[str], gap_minutes: int) -> DataFrame:
    """Join runs of equal keys of which each begins less than the gap after the one before ended."""
    by_time = Window.partitionBy(*keys).orderBy("first_request", "last_request")
    pause = epoch_micros("first_request") - epoch_micros(F.lag("last_request").over(by_time))
    begins = F.when(pause < gap_minutes * _MINUTE, 0).otherwise(1)
    numbered = runs.withColumn("_begins", begins).withColumn("_run", F.sum("_begins").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_run").agg(
        F.min("first_request").alias("first_request"), F.max("last_request").alias("last_request"), F.sum("requests").alias("requests")
    ).drop("_run")


def block_runs(requests: DataFrame, gap_minutes: int) -> DataFrame:
    """PULocationID, block, first_request, last_request and requests of every run within a block of
    time, single requests included.

    Rows equal in REQUEST_COLUMNS count once; those without a time or a pickup location don't count."""
    known = requests.where("request_datetime IS NOT NULL AND PULocationID IS NOT NULL").select(*REQUEST_COLUMNS)
    block = F.floor(epoch_micros("request_datetime") / F.lit(BLOCK_MINUTES * _MINUTE)).cast("long")
    once = known.withColumn("block", block).repartition("PULocationID", "block").dropDuplicates()
    single = once.select(
        "PULocationID",
        "block",
        F.col("request_datetime").alias("first_request"),
        F.col("request_datetime").alias("last_request"),
        F.lit(1).cast("long").alias("requests"),
    )
    return _joined(single, ["PULocationID", "block"], gap_minutes)


def bursts(runs: DataFrame, gap_minutes: int) -> DataFrame:
    """The runs of two or more requests over all time, from the runs of every block."""
    in_block = Window.partitionBy("PULocationID", "block")
    edge = (F.col("first_request") == F.min("first_request").over(in_block)) | (F.col("last_request") == F.max("last_request").over(in_block))
    marked = runs.withColumn("_edge", edge)
    columns = ["PULocationID", "first_request", "last_request", "requests"]
    across = _joined(marked.where("_edge").select(*columns), ["PULocationID"], gap_minutes)
    return marked.where("NOT _edge").select(*columns).unionByName(across.select(*columns)).where("requests > 1")
