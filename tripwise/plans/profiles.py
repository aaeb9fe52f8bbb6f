"""Profiling jobs over the landed trip tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripwise.operators import profiling
from tripwise.plans import inputs
from tripwise.sources.trips import CURRENT_TABLE, LEGACY_TABLE, TRIP_TABLES, read_table
from tripwise.storage import new_run_dir

PROFILED_MONTH = "2019-02"


def _per_table(spark: SparkSession, data_dir: str, fn) -> DataFrame:
    out = None
    for name in TRIP_TABLES:
        part = fn(read_table(spark, data_dir, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip table's columns as read: position, name, type, non-missing values and rows."""
    return _per_table(spark, data_dir, profiling.profile_schema)


def profile_non_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-missing values per column of each trip table."""
    return _per_table(spark, data_dir, profiling.profile_non_null_counts)


def profile_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of each trip table holding a missing value, with the count."""
    return _per_table(spark, data_dir, profiling.profile_null_columns)


def profile_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each trip table with any missing value."""
    return _per_table(spark, data_dir, profiling.profile_null_rows)


def profile_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max of every numeric and timestamp landing column."""
    return profiling.profile_describe(inputs.landing(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column positions and types of the two file layouts side by side."""
    return profiling.schema_drift(read_table(spark, data_dir, CURRENT_TABLE), read_table(spark, data_dir, LEGACY_TABLE))


def _profiled_month(spark: SparkSession, data_dir: str, month: str) -> DataFrame:
    return inputs.in_month(inputs.landing(spark, data_dir), month)


def boxplot_stats(spark: SparkSession, data_dir: str, month: str = PROFILED_MONTH) -> DataFrame:
    """Whole-mile quartiles and whisker ends of the profiled month, uncleaned."""
    return profiling.boxplot_stats(profiling.whole_mile_values(_profiled_month(spark, data_dir, month)))


def boxplot_outliers(spark: SparkSession, data_dir: str, month: str = PROFILED_MONTH) -> DataFrame:
    """Whole-mile values beyond the box-plot fences in the profiled month, with their counts."""
    return profiling.boxplot_outliers(profiling.whole_mile_values(_profiled_month(spark, data_dir, month)))


def whole_miles_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows per whole-mile distance, all months."""
    return profiling.histogram(profiling.whole_mile_values(inputs.landing(spark, data_dir)))


@dataclass
class MonthProfile:
    """The exploratory profile of one landed month."""

    columns: DataFrame  # one row per column: position, name, type, rows, non_missing, missing
    rows_with_missing: DataFrame  # one row: rows, rows_with_missing
    box_plot: DataFrame  # whole-mile box plot numbers, as boxplot_stats


def month_profile(spark: SparkSession, data_dir: str, month: str = PROFILED_MONTH) -> MonthProfile:
    rows = _profiled_month(spark, data_dir, month)
    return MonthProfile(
        columns=profiling.column_profile(rows),
        rows_with_missing=profiling.profile_null_rows(rows, month).drop("table_name"),
        box_plot=profiling.boxplot_stats(profiling.whole_mile_values(rows)),
    )


def eda_month_profile(spark: SparkSession, data_dir: str, month: str = PROFILED_MONTH) -> DataFrame:
    """Column profile of one landed month (all copies and repeats); its number of rows with a missing
    value and its whole-mile box plot numbers go to tables in a run folder."""
    run = new_run_dir(spark, "eda_month_profile")
    profile = month_profile(spark, data_dir, month)
    profile.rows_with_missing.coalesce(1).write.parquet(f"{run}/rows_with_missing")
    profile.box_plot.coalesce(1).write.parquet(f"{run}/box_plot")
    return profile.columns
