"""Jobs over the landed trip files: reading both layouts, landing, cleaning, features, copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwise.functions import request_date, request_time
from tripwise.operators import copies
from tripwise.operators.cleaning import clean_trips as _clean_trips
from tripwise.operators.cleaning import keep_rule
from tripwise.operators.features import trip_features as _trip_features
from tripwise.operators.recent import with_free_driver_minutes, with_recent_requests, with_tip_history
from tripwise.operators.reports import preview_rows
from tripwise.plans import etl, inputs
from tripwise.schema import LABELLED_COLUMNS, LANDING_COLUMNS, TRUSTED_COLUMNS
from tripwise.sources.datasets import read_dataset, write_new_dataset
from tripwise.sources.manifest import file_manifest as _file_manifest
from tripwise.sources.trips import TRIP_TABLES, table_path, with_source_month
from tripwise.storage import new_run_dir


def union_trip_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both layouts as one table in the current layout, columns matched by name."""
    return inputs.landing(spark, data_dir)


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the landing rows and write them as a new month-partitioned cleaned dataset."""
    uri = f"{new_run_dir(spark, 'clean_trips')}/cleaned"
    cleaned = inputs.cleaned(spark, data_dir)
    write_new_dataset(cleaned, uri)
    return read_dataset(spark, uri, LANDING_COLUMNS, schema=cleaned.schema)


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive trusted rows from the cleaned rows and write them as a new trusted dataset."""
    uri = f"{new_run_dir(spark, 'trip_features')}/trusted"
    trusted = _trip_features(inputs.cleaned(spark, data_dir), inputs.zone_map(spark, data_dir))
    write_new_dataset(trusted, uri)
    return read_dataset(spark, uri, TRUSTED_COLUMNS, schema=trusted.schema)


def labelled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trusted trips of the 2020 files, labelled."""
    return inputs.labelled_training_year(spark, data_dir).select(*LABELLED_COLUMNS)


def trip_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trusted trips with the requests made at their pickup location in the hour before.

    Takes the latest copy of every file and each distinct row once. Requests that cleaning drops
    count as demand too."""
    counted = with_recent_requests(copies.keep_latest_copies(inputs.landing(spark, data_dir)))
    return _trip_features(_clean_trips(counted), inputs.zone_map(spark, data_dir), ("recent_requests",))


def nearest_free_driver_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trusted trips with the minutes since a driver last became free at their pickup location.

    Takes the latest copy of every file and each distinct row once. Drop-offs of trips that cleaning
    drops count too."""
    latest = copies.keep_latest_copies(inputs.landing(spark, data_dir))
    timed = with_free_driver_minutes(latest.where(keep_rule()), latest)
    return _trip_features(_clean_trips(timed), inputs.zone_map(spark, data_dir), ("free_driver_minutes",))


def tip_history_features(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """Trusted trips with how many trips from their pickup location ended in the days before, and the
    share of those that were tipped well.

    Takes the latest copy of every file and each distinct row once. A tip counts from the drop-off on,
    as it isn't known before."""
    kept = copies.keep_latest_copies(inputs.landing(spark, data_dir)).where(keep_rule())
    distinct = kept.repartition("PULocationID", "request_datetime").dropDuplicates()
    known = ("PULocationID", "request_datetime", "dropoff_datetime")
    trusted = _trip_features(_clean_trips(distinct), inputs.zone_map(spark, data_dir), known)
    return with_tip_history(trusted, days).drop(*known)


def dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows with exact repeats removed (all columns compared, NULL and NaN equal)."""
    return copies.dedup_trips(inputs.landing(spark, data_dir))


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed copy of every monthly file: month, landing time, rows and whether it is the latest."""
    return copies.landing_file_inventory(inputs.landing(spark, data_dir))


def _sources(data_dir: str) -> list[str]:
    return [table_path(data_dir, t) for t in TRIP_TABLES]


def landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land both layouts into one new month-partitioned dataset and audit rows per month."""
    return etl.land_files(spark, _sources(data_dir), f"{new_run_dir(spark, 'landing_ingest')}/landing")


def monthly_etl(
    spark: SparkSession, data_dir: str, run_dir: str | None = None, months_per_batch: int | None = None
) -> DataFrame:
    """Run cleaning and features over every landed month, writing cleaned and trusted datasets.

    They are written to run_dir, or else to a new folder. Called again with the run_dir of a run that
    stopped, the job finishes the months that are left, months_per_batch at a time."""
    run = run_dir or new_run_dir(spark, "monthly_etl")
    landing = with_source_month(inputs.landing(spark, data_dir))
    zones = inputs.zone_map(spark, data_dir)
    return etl.run_monthly_etl(spark, landing, zones, f"{run}/cleaned", f"{run}/trusted", months_per_batch)


def new_month_etl(
    spark: SparkSession,
    data_dir: str,
    month: str = "2023-01",
    run_dir: str | None = None,
    cleaned_uri: str | None = None,
    trusted_uri: str | None = None,
) -> DataFrame:
    """Take one landed month through cleaning and features and return its trusted rows.

    The month is added to the datasets at cleaned_uri and trusted_uri, which are by default `cleaned`
    and `trusted` in run_dir or in a new folder. Their other months stay as they are. A month that is
    already finished there is not written again."""
    run = run_dir or new_run_dir(spark, "new_month_etl")
    cleaned_uri, trusted_uri = cleaned_uri or f"{run}/cleaned", trusted_uri or f"{run}/trusted"
    landing = with_source_month(inputs.in_month(inputs.landing(spark, data_dir), month))
    zones = inputs.zone_map(spark, data_dir)
    etl.run_monthly_etl(spark, landing, zones, cleaned_uri, trusted_uri)
    schema = _trip_features(_clean_trips(landing), zones).select(*TRUSTED_COLUMNS).schema
    return read_dataset(spark, trusted_uri, TRUSTED_COLUMNS, months=[month], schema=schema)


def restatement_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip rows that each re-landed monthly file added and removed against its previous copy."""
    return copies.restatement_changes(inputs.landing(spark, data_dir))


def month_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land, run the monthly job, then apply re-landed files as replacements; returns the
    restated landing rows."""
    run = new_run_dir(spark, "month_restatement")
    zones = inputs.zone_map(spark, data_dir)
    etl.land_files(spark, _sources(data_dir), f"{run}/landing")
    etl.run_monthly_etl(spark, read_dataset(spark, f"{run}/landing"), zones, f"{run}/cleaned", f"{run}/trusted")
    etl.restate_months(spark, f"{run}/landing", f"{run}/cleaned", f"{run}/trusted", zones, f"{run}/staging")
    return read_dataset(spark, f"{run}/landing", LANDING_COLUMNS)


def quarantine_bad_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected landing rows with the first rule each breaks; accepted rows go to a cleaned
    dataset, and the accepted and rejected rows of each month to a table beside it."""
    run = new_run_dir(spark, "quarantine_bad_trips")
    result = etl.quarantine_trips(
        spark, inputs.landing(spark, data_dir), inputs.zone_map(spark, data_dir), f"{run}/cleaned", f"{run}/quarantine"
    )
    result.counts.coalesce(1).write.parquet(f"{run}/counts")
    return result.rejected


def file_manifest(spark: SparkSession, data_dir: str, dataset_uri: str | None = None) -> DataFrame:
    """The files of a dataset with month, size and time, from storage metadata alone.

    Lists dataset_uri as it is, or else lands both layouts of data_dir in a new dataset first."""
    if dataset_uri is None:
        dataset_uri = f"{new_run_dir(spark, 'file_manifest')}/landing"
        etl.land_files(spark, _sources(data_dir), dataset_uri)
    return _file_manifest(spark, dataset_uri)


def landing_preview(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """The earliest requests of the landed trips, with date and time apart, to look at before a run."""
    landing = inputs.landing(spark, data_dir).where("request_datetime IS NOT NULL")
    order = ["request_datetime", "source_file", "landed_at", "PULocationID", "DOLocationID", "trip_miles", "base_passenger_fare"]
    first = preview_rows(landing.select(*order), rows, order)
    return first.select(request_date("request_datetime").alias("request_date"), request_time("request_datetime").alias("request_time"), *order[1:])
