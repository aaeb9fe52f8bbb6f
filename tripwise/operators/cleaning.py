"""Landing to cleaned: the row-level keep rule and its quarantine counterpart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.functions import trip_minutes
from tripwise.schema import TIMESTAMP_COLUMNS

MAX_TRIP_MILES = 15.0


def timestamps_present(columns: list[str] = TIMESTAMP_COLUMNS) -> Column:
    """All listed timestamps are non-NULL. Written as isNotNull tests so they reach the scan."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def within_distance(max_miles: float = MAX_TRIP_MILES, col: str = "trip_miles") -> Column:
    """trip_miles <= max_miles. NULL and NaN fail (NaN orders above every number); zero and
    negative distances pass."""
    return F.col(col) <= F.lit(float(max_miles))


def keep_rule(max_miles: float = MAX_TRIP_MILES) -> Column:
    return timestamps_present() & within_distance(max_miles)


def drop_null_rows(df: DataFrame, subset: list[str] = TIMESTAMP_COLUMNS) -> DataFrame:
    """Drop a row when any listed column is NULL."""
    return df.where(timestamps_present(subset))


def filter_max_distance(df: DataFrame, max_miles: float = MAX_TRIP_MILES) -> DataFrame:
    return df.where(within_distance(max_miles))


def clean_trips(landing: DataFrame, max_miles: float = MAX_TRIP_MILES) -> DataFrame:
    """Keep rows with all four timestamps and at most max_miles; trip_time becomes minutes.

    Takes landing rows only: trip_time keeps its name when its unit changes, so cleaning twice
    would divide twice. Nothing is deduplicated. A narrow transformation: no shuffle; Catalyst
    merges the two filters and pushes both to the scan."""
    kept = filter_max_distance(drop_null_rows(landing), max_miles)
    return kept.withColumn("trip_time", trip_minutes("trip_time"))


def reject_reason(
    pickup_borough: str = "PULocationBorough",
    dropoff_borough: str = "DOLocationBorough",
    max_miles: float = MAX_TRIP_MILES,
    unknown: str = "N/A",
) -> Column:
    """The first rule a landing row breaks, NULL when it breaks none."""
    return (
        F.when(~timestamps_present(), F.lit("missing_timestamp"))
        .when(~F.coalesce(within_distance(max_miles), F.lit(False)), F.lit("bad_miles"))
        .when(F.col(pickup_borough) == unknown, F.lit("unknown_pickup"))
        .when(F.col(dropoff_borough) == unknown, F.lit("unknown_dropoff"))
    )
