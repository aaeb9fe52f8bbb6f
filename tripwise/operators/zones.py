"""Placing location ids in boroughs.

The borough lists overlap and repeat ids, so they are first resolved into one borough per id;
trips then look ids up with a broadcast join that can never add rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.operators.joins import broadcast_if_small

# The five boroughs trips are placed in. An id listed under several of them goes to the first in
# this order; lists under any other name (such as EWR or Unknown) are ignored.
BOROUGH_ORDER = ["Bronx", "Brooklyn", "Queens", "Manhattan", "Staten Island"]
UNKNOWN_BOROUGH = "N/A"


def zone_borough_map(zones: DataFrame, order: list[str] = BOROUGH_ORDER) -> DataFrame:
    """One row per distinct non-NULL listed id: location_id and its first-listed borough."""
    priority = F.array_position(F.array(*[F.lit(b) for b in order]), F.col("borough"))
    return (
        zones.where(F.col("borough").isin(order))
        .select("borough", priority.alias("priority"), F.explode("location_ids").alias("location_id"))
        .where(F.col("location_id").isNotNull())
        .groupBy("location_id")
        .agg(F.min_by("borough", "priority").alias("borough"))
    )


def zone_lookup(zone_map: DataFrame) -> DataFrame:
    """The resolved map, marked for broadcast when its size allows."""
    return broadcast_if_small(zone_map.select("location_id", "borough"))


def place_borough(
    df: DataFrame,
    lookup: DataFrame,
    id_col: str,
    out_col: str,
    keep_unplaced: bool = True,
) -> DataFrame:
    """Add out_col, the borough of id_col.

    keep_unplaced=True keeps every row and gives 'N/A' to NULL or unlisted ids (a left join);
    False drops those rows (an inner join, which also lets the NULL test reach the scan).
    The lookup has one row per id, so no trip is duplicated."""
    key = f"_{out_col}_id"
    side = lookup.select(F.col("location_id").alias(key), F.col("borough").alias(out_col))
    joined = df.join(side, df[id_col] == side[key], "left" if keep_unplaced else "inner").drop(key)
    if keep_unplaced:
        joined = joined.withColumn(out_col, F.coalesce(F.col(out_col), F.lit(UNKNOWN_BOROUGH)))
    return joined


def place_trips(df: DataFrame, zone_map: DataFrame, keep_unplaced: bool = True) -> DataFrame:
    """Place both pickup and drop-off ids, with one size-checked lookup table."""
    lookup = zone_lookup(zone_map)
    out = place_borough(df, lookup, "PULocationID", "PULocationBorough", keep_unplaced)
    return place_borough(out, lookup, "DOLocationID", "DOLocationBorough", keep_unplaced)


def zone_list_conflicts(
    spark: SparkSession,
    zones: DataFrame,
    max_location_id: int = 265,
    order: list[str] = BOROUGH_ORDER,
) -> DataFrame:
    """Ids from 1 to max_location_id listed more than once across the five lists, or never.

    Columns: location_id, listings, boroughs (distinct, sorted), chosen ('N/A' when unlisted)."""
    listed = (
        zones.where(F.col("borough").isin(order))
        .select("borough", F.explode("location_ids").alias("location_id"))
        .where(F.col("location_id").isNotNull())
        .groupBy("location_id")
        .agg(
            F.count(F.lit(1)).cast("int").alias("listings"),
            F.array_sort(F.collect_set("borough")).alias("boroughs"),
        )
    )
    ids = spark.range(1, max_location_id + 1).select(F.col("id").alias("location_id"))
    chosen = zone_borough_map(zones, order).withColumnRenamed("borough", "chosen")
    return (
        ids.join(listed, "location_id", "left")
        .join(chosen, "location_id", "left")
        .select(
            "location_id",
            F.coalesce("listings", F.lit(0)).cast("int").alias("listings"),
            F.coalesce("boroughs", F.array().cast("array<string>")).alias("boroughs"),
            F.coalesce("chosen", F.lit(UNKNOWN_BOROUGH)).alias("chosen"),
        )
        .where(F.col("listings") != 1)
    )
