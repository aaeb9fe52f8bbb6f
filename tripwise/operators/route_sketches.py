"""Distinct routes of any span of months, from one small sketch for each month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwise.functions import source_month

#: Registers of a sketch, as a power of two: a standard error of about 0.6%, in some 32 KB.
SKETCH_SIZE = 15


def monthly_sketches(landing: DataFrame) -> DataFrame:
    """Per file month, a HyperLogLog sketch of its routes, and the landing time and number of the rows
    it was made from. Only the two location ids and the file columns are read."""
    route = F.when(
        F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull(),
        F.concat_ws(">", F.col("PULocationID"), F.col("DOLocationID")),
    )
    return landing.groupBy(source_month().alias("source_month")).agg(
        F.hll_sketch_agg(route, SKETCH_SIZE).alias("routes"),
        F.count(route).alias("routed_rows"),
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
    )


def distinct_routes_by_span(sketches: DataFrame) -> DataFrame:
    """For every span of months that have routes: first_month, last_month and the estimated number of
    distinct routes in it, both ends included.

    The sketches of a span are merged from its first month on, so each span costs one merge."""
    months = sketches.where("routed_rows > 0").select("source_month", "routes")
    # One row a month: the window and the list of months stay small however many trips there are.
    until_now = Window.orderBy("source_month").rowsBetween(Window.unboundedPreceding, 0)
    spans = months.withColumn("first", F.collect_list("source_month").over(until_now)).withColumn("first_month", F.explode("first"))
    from_first = Window.partitionBy("first_month").orderBy("source_month").rowsBetween(Window.unboundedPreceding, 0)
    merged = F.hll_sketch_estimate(F.hll_union_agg("routes").over(from_first))
    return spans.select("first_month", F.col("source_month").alias("last_month"), merged.alias("distinct_routes"))
