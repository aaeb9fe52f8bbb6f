"""Monthly landing-to-trusted jobs over month-partitioned datasets.

Datasets live at URIs chosen by the caller and are partitioned by ``source_month``; months are
written with dynamic partition overwrite, so a job touches only the months it (re)computes.
Finished months are recorded as marker files in a ``_done`` folder beside the data (Spark skips
names starting with ``_`` when reading), which is what lets a stopped run resume where it left off.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.operators.cleaning import clean_trips, reject_reason
from tripwise.operators.copies import keep_latest_copies, relanded_months
from tripwise.operators.features import trip_features
from tripwise.operators.zones import place_trips
from tripwise.schema import LANDING_COLUMNS, LANDING_SCHEMA, MONTH_PARTITION
from tripwise.sources.datasets import month_counts, read_dataset, replace_months, write_new_dataset
from tripwise.sources.trips import read_landing, with_source_month
from tripwise.storage import list_child_names, path_exists, require_absent, write_marker

DONE_FOLDER = "_done"


def land_files(spark: SparkSession, source_uris: list[str], landing_uri: str) -> DataFrame:
    """Land monthly files of any layout, rows unchanged, into one month-partitioned dataset.

    Returns the audit: per month, source_rows counted from the files and landed_rows read back
    from the written dataset. Fails before any work if landing_uri exists."""
    require_absent(spark, landing_uri)
    source = with_source_month(read_landing(spark, *source_uris, schema=LANDING_SCHEMA))
    write_new_dataset(source, landing_uri)
    landed = read_dataset(spark, landing_uri)
    return (
        month_counts(source, "source_rows")
        .join(month_counts(landed, "landed_rows"), MONTH_PARTITION, "full_outer")
        .select(
            MONTH_PARTITION,
            F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
            F.coalesce("landed_rows", F.lit(0)).alias("landed_rows"),
        )
    )


def finished_months(spark: SparkSession, trusted_uri: str) -> set[str]:
    return set(list_child_names(spark, f"{trusted_uri}/{DONE_FOLDER}"))


def _months_in(spark: SparkSession, landing: DataFrame) -> list[str]:
    """The file months present in the landing rows (one small aggregate)."""
    rows = landing.select(MONTH_PARTITION).where(F.col(MONTH_PARTITION).isNotNull()).distinct().collect()
    return sorted(r[0] for r in rows)


def run_monthly_etl(
    spark: SparkSession,
    landing: DataFrame,
    zone_map: DataFrame,
    cleaned_uri: str,
    trusted_uri: str,
    months_per_batch: int | None = None,
) -> DataFrame:
    """Clean and derive features for every landed month not yet finished.

    ``landing`` holds landing rows with a ``source_month`` column; read it from a partitioned
    landing dataset so that each batch prunes to its months. Months already marked finished are
    never rewritten. An unfinished month is rewritten whole (dynamic overwrite), so a run that
    stopped half-way leaves no doubled or partial months behind after a restart.

    Returns one row per landed month: landing_rows, cleaned_rows and trusted_rows."""
    done = finished_months(spark, trusted_uri)
    todo = [m for m in _months_in(spark, landing) if m not in done]
    step = months_per_batch or max(len(todo), 1)
    for start in range(0, len(todo), step):
        batch = todo[start : start + step]
        rows = landing.where(F.col(MONTH_PARTITION).isin(batch))
        replace_months(clean_trips(rows), cleaned_uri)
        schema = clean_trips(rows.select(*LANDING_COLUMNS)).schema
        cleaned = read_dataset(spark, cleaned_uri, months=batch, schema=schema)
        replace_months(trip_features(cleaned, zone_map), trusted_uri)
        for m in batch:
            write_marker(spark, f"{trusted_uri}/{DONE_FOLDER}/{m}")
    return etl_counts(spark, landing, cleaned_uri, trusted_uri)


def etl_counts(spark: SparkSession, landing: DataFrame, cleaned_uri: str, trusted_uri: str) -> DataFrame:
    counts = month_counts(landing, "landing_rows")
    for uri, name in ((cleaned_uri, "cleaned_rows"), (trusted_uri, "trusted_rows")):
        if path_exists(spark, uri):
            written = month_counts(read_dataset(spark, uri, schema=T.StructType([])), name)
        else:  # nothing written yet: no month kept a row
            written = spark.createDataFrame([], f"{MONTH_PARTITION} string, {name} bigint")
        counts = counts.join(written, MONTH_PARTITION, "left")
    return counts.select(
        MONTH_PARTITION,
        "landing_rows",
        F.coalesce("cleaned_rows", F.lit(0)).alias("cleaned_rows"),
        F.coalesce("trusted_rows", F.lit(0)).alias("trusted_rows"),
    )


def restate_months(
    spark: SparkSession,
    landing_uri: str,
    cleaned_uri: str,
    trusted_uri: str,
    zone_map: DataFrame,
    staging_uri: str,
) -> list[str]:
    """Apply re-landed files as replacements in the landing, cleaned and trusted datasets.

    Only months holding a file with more than one landed copy are rewritten, each with the rows
    of its files' latest copies; other months stay untouched. The kept rows are staged first, in a
    new folder under staging_uri, since a dataset cannot be overwritten while it is being read. The
    landing dataset is replaced last: after a stop at any point, a rerun still finds what is left to
    restate, and after a complete run it changes nothing. Returns the restated months."""
    landing = read_dataset(spark, landing_uri)
    months = sorted(r[0] for r in relanded_months(landing).collect())
    if not months:
        return []
    staged = f"{staging_uri}/{uuid.uuid4().hex}"
    affected = read_dataset(spark, landing_uri, months=months)
    write_new_dataset(keep_latest_copies(affected.select(*LANDING_COLUMNS)), staged)
    kept = read_dataset(spark, staged)
    replace_months(clean_trips(kept), cleaned_uri, months)
    replace_months(trip_features(clean_trips(kept), zone_map), trusted_uri, months)
    replace_months(kept, landing_uri)
    return months


@dataclass
class QuarantineResult:
    rejected: DataFrame  # landing columns plus reject_reason
    counts: DataFrame  # per month: accepted_rows, rejected_rows


def quarantine_trips(
    spark: SparkSession,
    landing: DataFrame,
    zone_map: DataFrame,
    cleaned_uri: str,
    quarantine_uri: str,
) -> QuarantineResult:
    """Split landing rows into accepted trips (written, cleaned, to cleaned_uri) and rejected rows
    tagged with the first rule they break (written to quarantine_uri).

    Tagging is narrow (two broadcast lookups), so each of the two writes re-derives it from the
    scan rather than storing a tagged copy of every row."""
    tagged = place_trips(landing.select(*LANDING_COLUMNS), zone_map).withColumn("reject_reason", reject_reason())
    accepted = tagged.where(F.col("reject_reason").isNull()).select(*LANDING_COLUMNS)
    rejected = tagged.where(F.col("reject_reason").isNotNull()).select(*LANDING_COLUMNS, "reject_reason")
    cleaned = clean_trips(accepted)
    write_new_dataset(cleaned, cleaned_uri)
    write_new_dataset(rejected, quarantine_uri)
    written_rejects = read_dataset(spark, quarantine_uri, schema=rejected.schema)
    counts = (
        month_counts(read_dataset(spark, cleaned_uri, schema=cleaned.schema), "accepted_rows")
        .join(month_counts(written_rejects, "rejected_rows"), MONTH_PARTITION, "full_outer")
        .fillna(0)
    )
    return QuarantineResult(rejected=written_rejects.select(*LANDING_COLUMNS, "reject_reason"), counts=counts)
