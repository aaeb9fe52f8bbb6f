"""Connected components of a graph of links, by alternating star contractions.

Each round points every node's larger neighbours, then its smaller ones, at the smallest node it
knows (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). A node's neighbours
are never gathered: their minimum is a combinable aggregate that is joined back to the links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm.scratch import Scratch


def _large_star(links: DataFrame) -> DataFrame:
    """links: (node, other) with node > other."""
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return (
        both.where("other > node")
        .join(least, "node")
        .select(F.col("other").alias("node"), F.col("least").alias("other"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    moved = links.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return (
        moved.where("node <> other")
        .unionByName(least.select("node", F.col("least").alias("other")))
        .distinct()
    )


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) for every node that has a link; component is the smallest node reachable.

    links has two columns of comparable ids, in any order and with repeats allowed. A link with a
    null end or with itself is ignored. Nodes without links are absent, the smallest node of each
    component included, so that callers default a missing component to the node itself.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    now = scratch.keep(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct()
    )
    before = None
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if seen == before or not seen[0]:
            return now.select("node", F.col("other").alias("component"))
        after = scratch.keep(_small_star(_large_star(now)))
        scratch.drop(now)
        now, before = after, seen
