"""Streaming trip jobs.

Row-level jobs append to month-partitioned Parquet through the file sink, whose commit log and
the query checkpoint make each file's rows land exactly once across restarts. Running aggregates
are published after every micro-batch as a changelog: the rows a batch updated are written under
that batch's id (rewritten whole if the batch is replayed), and the current result is each key's
row from its latest batch.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripwise.functions import source_month
from tripwise.model.encoding import numeric_features_complete
from tripwise.model.training import probability_of_good_tip
from tripwise.operators.cleaning import clean_trips
from tripwise.operators.features import label_trips, trip_features
from tripwise.schema import LABELLED_COLUMNS, MONTH_PARTITION
from tripwise.streaming.sources import instant_wall_clock, wall_clock_instant

BATCH_ID = "batch_id"
#: Most files that a micro-batch adds to a month.
FILES_PER_MONTH = 4


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH_PARTITION, source_month("source_file"))


def append_by_month(df: DataFrame, out_uri: str, checkpoint_uri: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream's rows to a month-partitioned Parquet dataset.

    The rows of a month are brought together in a few tasks first, else every task would leave a small
    file in every month."""
    file = F.pmod(F.xxhash64(*df.columns), F.lit(FILES_PER_MONTH))
    writer = (
        _with_month(df)
        .repartition(MONTH_PARTITION, file)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy(MONTH_PARTITION)
        .option("checkpointLocation", checkpoint_uri)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(out_uri)


def publish_changelog(df: DataFrame, out_uri: str, checkpoint_uri: str, output_mode: str = "update", available_now: bool = True) -> StreamingQuery:
    """Publish an aggregating stream's updated rows after every micro-batch, keyed by batch id."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_ID, F.lit(batch_id)).write.mode("overwrite").parquet(f"{out_uri}/{BATCH_ID}={batch_id}")

    writer = df.writeStream.outputMode(output_mode).foreachBatch(write_batch).option("checkpointLocation", checkpoint_uri)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_values(spark: SparkSession, changelog_uri: str, keys: list[str], values: list[str]) -> DataFrame:
    """The latest published row of every key."""
    log = spark.read.parquet(changelog_uri)
    latest = F.max_by(F.struct(*values), F.col(BATCH_ID))
    return log.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def clean_stream(landed: DataFrame) -> DataFrame:
    return clean_trips(landed)


def trusted_stream(landed: DataFrame, zone_map: DataFrame) -> DataFrame:
    """Cleaning, then features; the zone map is a static table joined by broadcast."""
    return trip_features(clean_trips(landed), zone_map)


def rides_by_year_month_stream(landed: DataFrame, zone_map: DataFrame) -> DataFrame:
    """Running trusted trips per request year and month. No watermark: a late row still updates
    its month, and the state holds one row per month."""
    return trusted_stream(landed, zone_map).groupBy("year", "month").agg(F.count(F.lit(1)).alias("trips"))


def hourly_requests_stream(landed: DataFrame) -> DataFrame:
    """Requests per wall-clock hour; windows stay open, so late rows correct published counts."""
    return (
        landed.where(F.col("request_datetime").isNotNull())
        .groupBy(F.window("request_datetime", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("requests"))
        .select(F.col("w.start").alias("window_start"), "requests")
    )


def watermarked_requests_stream(landed: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Requests per hour with a watermark of ``delay`` behind the latest request seen: a window
    is emitted once the watermark passes its end, and rows for closed windows are dropped."""
    events = landed.where(F.col("request_datetime").isNotNull()).withColumn(
        "event_time", wall_clock_instant("request_datetime")
    )
    return (
        events.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("requests"))
        .select(instant_wall_clock(F.col("w.start")).alias("window_start"), "requests")
    )


def scored_stream(landed: DataFrame, zone_map: DataFrame, model: PipelineModel) -> DataFrame:
    """Trusted, labelled and scored trips; rows lacking a numeric feature are left out."""
    labelled = label_trips(trusted_stream(landed, zone_map)).where(numeric_features_complete())
    return probability_of_good_tip(model, labelled, LABELLED_COLUMNS)
