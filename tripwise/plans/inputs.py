"""The standard inputs of the jobs, derived from a folder of tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions import source_month
from tripwise.operators.cleaning import clean_trips
from tripwise.operators.features import label_trips, trip_features
from tripwise.operators.zones import zone_borough_map
from tripwise.sources.trips import read_zones, union_trip_layouts

TRAINING_YEAR = "2020"


def landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_trip_layouts(spark, data_dir)


def zone_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_borough_map(read_zones(spark, data_dir))


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_trips(landing(spark, data_dir))


def trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_features(cleaned(spark, data_dir), zone_map(spark, data_dir))


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trusted trips of every month, labelled."""
    return label_trips(trusted(spark, data_dir))


def in_year(df: DataFrame, year: str) -> DataFrame:
    """Rows whose landed file names a month of the given year.

    The plain substring test is pushed to the Parquet reader, so row groups of other files are
    skipped by their statistics; the month test then makes the choice exact."""
    return df.where(F.col("source_file").contains(f"{year}-") & source_month("source_file").startswith(f"{year}-"))


def in_month(df: DataFrame, month: str) -> DataFrame:
    """Rows whose landed file names the given month (substring test pushed to the reader)."""
    return df.where(F.col("source_file").contains(month) & (source_month("source_file") == F.lit(month)))


def month_range(last: str, count: int | None = None, first: str | None = None) -> list[str]:
    """The YYYY-MM months up to and including last: from first on, or `count` of them."""
    end = int(last[:4]) * 12 + int(last[5:])
    start = int(first[:4]) * 12 + int(first[5:]) - 1 if first else end - count
    return [f"{m // 12:04d}-{m % 12 + 1:02d}" for m in range(start, end)]


def in_months(df: DataFrame, months: list[str]) -> DataFrame:
    """Rows whose landed file names one of the given months (substring tests pushed to the reader)."""
    named = reduce(lambda a, b: a | b, [F.col("source_file").contains(m) for m in months])
    return df.where(named & source_month("source_file").isin(months))


def labelled_training_year(spark: SparkSession, data_dir: str, year: str = TRAINING_YEAR) -> DataFrame:
    """The model's training population: labelled trips of the twelve files of one year."""
    return label_trips(trip_features(in_year(cleaned(spark, data_dir), year), zone_map(spark, data_dir)))
