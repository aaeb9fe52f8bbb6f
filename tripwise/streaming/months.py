"""Results that later files can correct, kept current month by month while trip files stream in.

Every micro-batch is stored under its number, divided by month. Then only the months that it touches
are worked out again, from all that is stored of them, and replace what was published before. However
late a row comes, it counts; the order of files and the size of batches change nothing. A batch that
runs again after a stop writes the same files again, so nothing is lost or doubled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripwise.functions import source_month
from tripwise.operators import bursts
from tripwise.operators.cleaning import clean_trips
from tripwise.operators.copies import dedup_trips, keep_latest_copies
from tripwise.operators.features import trip_features
from tripwise.schema import LANDING_COLUMNS
from tripwise.sources.datasets import replace_months
from tripwise.storage import path_exists
from tripwise.streaming.jobs import BATCH_ID

_MONTH = "month_key"


def _by_month(
    stream: DataFrame, month: Column, run_dir: str, renew: Callable[[DataFrame, list[str], int], None]
) -> StreamingQuery:
    """Store each micro-batch by month and call renew with all stored rows of the months it touches,
    those months, and the batch's number."""
    stored_uri = f"{run_dir}/received"
    stream = stream.withColumn(_MONTH, F.coalesce(month, F.lit("none")))
    schema = T.StructType([*stream.schema.fields, T.StructField(BATCH_ID, T.LongType())])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.hint("rebalance", _MONTH).write.mode("overwrite").partitionBy(_MONTH).parquet(f"{stored_uri}/{BATCH_ID}={batch_id}")
        stored = spark.read.schema(schema).parquet(stored_uri)
        # As many values as a batch has months.
        months = [r[0] for r in stored.where(F.col(BATCH_ID) == batch_id).select(_MONTH).distinct().collect()]
        if months:
            renew(stored.where(F.col(_MONTH).isin(months)), sorted(months), batch_id)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{run_dir}/checkpoint")
    return writer.trigger(availableNow=True).start()


def keep_trusted_current(landed: DataFrame, zone_map: DataFrame, run_dir: str) -> StreamingQuery:
    """Keep run_dir/trusted, partitioned by file month, to the trusted trips of the latest copy of every
    file, each distinct landed row once. A re-landed month is replaced, others are left alone."""

    def renew(rows: DataFrame, months: list[str], batch_id: int) -> None:
        once = dedup_trips(keep_latest_copies(rows.select(*LANDING_COLUMNS)))
        replace_months(trip_features(clean_trips(once), zone_map), f"{run_dir}/trusted", [m for m in months if m != "none"])

    return _by_month(landed, source_month(), run_dir, renew)


def keep_bursts_current(landed: DataFrame, gap_minutes: int, run_dir: str) -> StreamingQuery:
    """Publish the runs of closely following requests of every month that a micro-batch touches. What a
    later batch publishes for a month corrects what was published before."""

    def renew(rows: DataFrame, months: list[str], batch_id: int) -> None:
        runs = bursts.block_runs(rows, gap_minutes)
        month = F.date_format(F.col("first_request"), "yyyy-MM")
        runs.withColumn(_MONTH, month).write.mode("overwrite").parquet(f"{run_dir}/runs/{BATCH_ID}={batch_id}")

    requests = landed.where("request_datetime IS NOT NULL AND PULocationID IS NOT NULL").select(*bursts.REQUEST_COLUMNS)
    return _by_month(requests, F.date_format("request_datetime", "yyyy-MM"), run_dir, renew)


def current_bursts(spark: SparkSession, gap_minutes: int, run_dir: str) -> DataFrame:
    """The bursts over all files so far, from the latest runs of every month."""
    columns = "PULocationID long, block long, first_request timestamp_ntz, last_request timestamp_ntz, requests long"
    if not path_exists(spark, f"{run_dir}/runs"):
        return bursts.bursts(spark.createDataFrame([], columns), gap_minutes)
    published = spark.read.schema(f"{columns}, {_MONTH} string, {BATCH_ID} long").parquet(f"{run_dir}/runs")
    # One row a month.
    latest = F.broadcast(published.groupBy(_MONTH).agg(F.max(BATCH_ID).alias(BATCH_ID)))
    return bursts.bursts(published.join(latest, [_MONTH, BATCH_ID], "left_semi"), gap_minutes)
