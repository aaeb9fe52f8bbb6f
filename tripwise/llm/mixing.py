"""Mixing sources to target weights by entropy balancing.

Among all document rates that give each source its target number of words, the chosen ones stay
closest to one copy of everything in relative entropy. They tilt exponentially with a document's
size x: rate = exp(lambda x), at most MOST_COPIES. The dual problem has one lambda per source and
is solved with Newton steps. Each step is one aggregation over the counts of document sizes, which
are much smaller than the corpus. The rates are then rounded to whole copies so that each source's
words stay near its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.llm.scratch import Scratch

MOST_COPIES = 3
#: Relative distance from a target at which a source's Newton steps end.
CLOSE = 1e-6
#: Steps after which halving the bracket alone has reached double precision.
_MOST_STEPS = 60
#: Parts into which a source's documents are divided to add up their words in order.
_PARTS = 4096

_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Adds `target` to one row per source with `source` and `source_size`.

    Sources in order of code points, null last, take the weights in turn and share the sum of all
    sizes by them. A target stops at MOST_COPIES times the source's size and the rest is shared
    among the others by weight: sources reach that limit in order of limit per weight."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    limit = (MOST_COPIES * F.col("source_size")).cast("double")
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum(F.col("source_size").cast("double")).over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    level = left / F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    full = F.col("limit") <= F.col("weight") * F.col("level")
    # From the first source below its limit on, all are, and share by that source's level; it is
    # the highest there, as later ones count the limits of sources that stay below theirs.
    shared = F.max(F.when(~full, F.col("level"))).over(everything)
    return (
        sources.withColumn("weight", weight)
        .withColumn("limit", limit)
        .withColumn("level", level)
        .withColumn("shared", shared)
        .withColumn("target", F.when(full, F.col("limit")).otherwise(F.col("weight") * F.col("shared")))
        .drop("weight", "limit", "level", "shared")
    )


def _rate(tilt: Column, size: Column) -> Column:
    """Copies of a document before rounding; an infinite tilt gives every document the most."""
    return F.least(F.exp(F.least(tilt * size, F.lit(700.0))), F.lit(float(MOST_COPIES)))


def _newton(sizes: DataFrame, targets: DataFrame, scratch: Scratch) -> DataFrame:
    """The tilt of each source, for sizes divided by the source's word-weighted mean size."""
    counts = scratch.keep(sizes.where("size > 0").groupBy("source_key", "size").agg(F.count("*").alias("n")))
    words = F.col("n") * F.col("size").cast("double")
    scales = counts.groupBy("source_key").agg((F.sum(words * F.col("size")) / F.sum(words)).alias("scale"))
    ratio = F.col("target") / F.col("source_size")
    full = ratio >= MOST_COPIES * (1 - CLOSE)
    state = scratch.keep(
        targets.join(scales, "source_key")
        .select(
            "source_key",
            "scale",
            "target",
            F.when(full, F.lit(float("inf"))).otherwise(F.log(ratio)).alias("tilt"),
            F.lit(float("-inf")).alias("low"),
            F.lit(float("inf")).alias("high"),
            full.alias("done"),
        )
    )
    for _ in range(_MOST_STEPS):
        if state.where("not done").isEmpty():
            break
        x = F.col("size") / F.col("scale")
        mass = words * _rate(F.col("tilt"), x)
        slope = F.when(F.col("tilt") * x < F.log(F.lit(float(MOST_COPIES))), mass * x).otherwise(0.0)
        sums = (
            counts.join(state.where("not done"), "source_key")
            .groupBy("source_key")
            .agg(F.sum(mass).alias("mass"), F.sum(slope).alias("slope"))
        )
        # A Newton step for the logarithm of the words taken, which is close to straight.
        above = F.log(F.col("mass") / F.col("target"))
        step = F.col("tilt") - above * F.col("mass") / F.when(F.col("slope") > 0, F.col("slope"))
        low = F.when(above < 0, F.greatest("low", "tilt")).otherwise(F.col("low"))
        high = F.when(above > 0, F.least("high", "tilt")).otherwise(F.col("high"))
        middle = (
            F.when(F.col("new_low") == float("-inf"), F.col("new_high") - F.abs("new_high") - 1)
            .when(F.col("new_high") == float("inf"), F.col("new_low") + F.abs("new_low") + 1)
            .otherwise((F.col("new_low") + F.col("new_high")) / 2)
        )
        inside = (F.col("step") > F.col("new_low")) & (F.col("step") < F.col("new_high"))
        solved = F.col("done") | (F.abs("above") < CLOSE)
        after = scratch.keep(
            state.join(sums, "source_key", "left")
            .select("*", above.alias("above"), step.alias("step"), low.alias("new_low"), high.alias("new_high"))
            .select(
                "source_key",
                "scale",
                "target",
                F.when(solved, F.col("tilt")).when(inside, F.col("step")).otherwise(middle).alias("tilt"),
                F.col("new_low").alias("low"),
                F.col("new_high").alias("high"),
                solved.alias("done"),
            )
        )
        scratch.drop(state)
        state = after
    return state.select("source_key", "scale", "tilt")


def _rounded(rates: DataFrame, scratch: Scratch) -> DataFrame:
    """Adds whole `copies` to rows with `row`, `source_key`, `size`, `target` and `rate`.

    Every document gets the whole part of its rate. One copy more goes to the documents whose
    fraction exceeds their random number by most, until the source has its words; what is then
    missing or too much is made up by the one document whose size is nearest to it."""
    whole = F.floor("rate")
    chance = (F.pmod(F.xxhash64("row", F.lit("copies")), F.lit(1 << 30)) + 0.5) / (1 << 30)
    drawn = (
        rates.withColumn("whole", whole)
        .withColumn("place", chance - (F.col("rate") - whole))
        .withColumn("part", F.floor((F.col("place") + 1) / 2 * _PARTS))
        .withColumn("free", F.when(F.col("whole") < MOST_COPIES, F.col("size")).otherwise(0))
    )
    parts = drawn.groupBy("source_key", "part").agg(F.sum("free").alias("words"), F.sum(F.col("whole") * F.col("size")).alias("fixed"))
    by_source = Window.partitionBy("source_key")
    before = F.coalesce(F.sum("words").over(by_source.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("source_key", "part", before.alias("before"), F.sum("fixed").over(by_source).alias("fixed"))
    within = Window.partitionBy("source_key", "part").orderBy("place", "row").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("fixed") + F.col("before") + F.sum("free").over(within) - F.col("free") / 2
    more = (F.col("free") > 0) & (middle <= F.col("target"))
    rounded = scratch.keep(
        drawn.join(parts, ["source_key", "part"])
        .withColumn("copies", F.col("whole") + more.cast("long"))
        .drop("whole", "place", "part", "free", "before", "fixed", "rate")
        .withColumn("number", F.monotonically_increasing_id())  # fixed once written; ids may repeat
    )
    missing = rounded.groupBy("source_key").agg(
        (F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("missing")
    )
    change = F.signum("missing")
    possible = (F.col("size") > 0) & F.when(change > 0, F.col("copies") < MOST_COPIES).otherwise(F.col("copies") > 0)
    distance = F.abs(F.abs("missing") - F.col("size"))
    mended = (
        rounded.join(missing, "source_key")
        .where(possible & (distance < F.abs("missing")))
        .groupBy("source_key")
        .agg(F.min_by(F.struct("number", change.cast("long").alias("change")), F.struct(distance, "row", "copies", "number")).alias("mend"))
        .select("mend.number", "mend.change")
    )
    return rounded.join(mended, "number", "left").withColumn(
        "copies", F.col("copies") + F.coalesce("change", F.lit(0))
    )


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float],
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """How often to take each document so that the sources' words stand in the ratio of weights.

    Returns per document: its id under id_column, size (its words), source_size, target (words
    that its source should give), copies (0 to 3) and taken (copies times size).

    The weights go to the sources in order of code points and repeat; a null source is one more
    source and comes last. Texts without words are taken once and add nothing. Rows that repeat an
    id, or have none, count as documents of their own but share one random number. An empty table gives an empty result. Results depend on ids,
    sizes and sources only, so a rerun gives the same mix.
    """
    scratch = Scratch(documents.sparkSession, "mixing")
    sizes = scratch.keep(
        documents.select(
            F.col(id_column).alias("row"),
            F.col(source_column).alias("source"),
            F.coalesce(F.regexp_count(text_column, F.lit(_WORD)), F.lit(0)).cast("long").alias("size"),
        ).withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    )
    sources = sizes.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"))
    targets = scratch.keep(source_targets(sources, weights).drop("source"))
    tilts = _newton(sizes, targets, scratch)
    rate = F.when(F.col("size") > 0, _rate(F.col("tilt"), F.col("size") / F.col("scale"))).otherwise(1.0)
    rates = sizes.drop("source").join(targets, "source_key").join(tilts, "source_key", "left").withColumn("rate", rate)
    return _rounded(rates.drop("tilt", "scale"), scratch).select(
        F.col("row").alias(id_column),
        "size",
        "source_size",
        "target",
        "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
    )
