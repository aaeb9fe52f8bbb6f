"""Key figures as sums that add up, so that subtotals and later corrections need no trips again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.operators.reports import finite

#: Each mean and the labelled column it is taken over; NULL and NaN don't count.
MEANS = {
    "mean_fare": "base_passenger_fare",
    "mean_tips": "tips",
    "good_tip_share": "label",
    "mean_wait_minutes": "wait_minutes",
    "mean_trip_miles": "trip_miles",
}
SUM_COLUMNS = ["trips", *(f"{m}_{part}" for m in MEANS for part in ("sum", "rows"))]


def kpi_sums(labelled: DataFrame, keys: list[str | Column], times: Column | None = None) -> DataFrame:
    """Trips, and the sum and number of values behind each mean, by keys.

    times says how often a row counts; rows that are taken back count negatively."""
    times = F.lit(1) if times is None else times
    sums = [F.sum(times).cast("long").alias("trips")]
    for name, column in MEANS.items():
        value = finite(column)
        sums.append(F.coalesce(F.sum(value * times), F.lit(0.0)).alias(f"{name}_sum"))
        sums.append(F.coalesce(F.sum(F.when(value.isNotNull(), times)), F.lit(0)).cast("long").alias(f"{name}_rows"))
    return labelled.groupBy(*keys).agg(*sums)


def add_up(sums: DataFrame, keys: list[str], cube: bool = False) -> DataFrame:
    """Sums of sums by keys, or with cube by every choice of them."""
    grouped = sums.cube(*keys) if cube else sums.groupBy(*keys)
    return grouped.agg(*(F.sum(c).alias(c) for c in SUM_COLUMNS))


def kpi_means(sums: DataFrame, keys: list[str]) -> DataFrame:
    """Keys, trips and the means that the sums stand for; groups without a trip are left out."""
    means = (F.when(F.col(f"{m}_rows") > 0, F.col(f"{m}_sum") / F.col(f"{m}_rows")).alias(m) for m in MEANS)
    return sums.where("trips > 0").select(*keys, "trips", *means)


def kpi_cube(labelled: DataFrame, month: Column) -> DataFrame:
    """Key figures by file month, company and pickup borough with every subtotal.

    A dimension that is NULL stands for all its values together. Trips are read and added up once, by
    all three dimensions; the subtotals come from those few sums."""
    keys = ["source_month", "hvfhs_company", "PULocationBorough"]
    finest = kpi_sums(labelled, [month.alias("source_month"), *keys[1:]])
    return kpi_means(add_up(finest, keys, cube=True), keys)
