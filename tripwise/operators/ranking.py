"""Order statistics computed across the cluster: running totals over a sorted column, exact
quantiles and histograms of distinct values.

A window over the whole table would pull every row into one task. Instead rows are first
collapsed to one row per distinct value (a partial aggregation, so a value held by a third of all
rows is one row), range-partitioned on the value, and checkpointed so that every row keeps the
segment it was given even if a task is re-run. Running totals are then taken inside each
segment and shifted by the totals of the segments before it, a table with one row per segment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.operators.joins import LOCAL_ROWS, broadcast_if_small
from tripwise.storage import checkpointed

_SEG = "_segment"


# Most distinct values one segment holds when the segment count is derived from the data.
ROWS_PER_SEGMENT = 1_000_000


def _default_segments(df: DataFrame) -> int:
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def _segments(df: DataFrame, segments: int | None) -> int:
    """The given segment count, else enough segments for ROWS_PER_SEGMENT rows each (at least
    the session's shuffle partitions), so a segment's sort never grows with the data."""
    if segments:
        return segments
    return max(_default_segments(df), -(-df.count() // ROWS_PER_SEGMENT))


def running_totals(
    df: DataFrame,
    order_col: str,
    weights: list[str],
    group_cols: list[str] | tuple[str, ...] = (),
    descending: bool = False,
    segments: int | None = None,
) -> DataFrame:
    """Add, for each weight w, ``cum_<w>``: the sum of w over rows of the same group whose
    order_col comes before this row's or equals it. order_col must be unique within a group
    (collapse duplicates first) and non-NULL.
    """
    groups = list(group_cols)
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    tagged = (
        df.repartitionByRange(_segments(df, segments), *[F.col(g) for g in groups], order)
        .withColumn(_SEG, F.spark_partition_id())
    )
    tagged = checkpointed(tagged)
    seg_sums = tagged.groupBy(*groups, _SEG).agg(*[F.sum(w).alias(f"_seg_{w}") for w in weights])
    before = Window.partitionBy(*groups).orderBy(_SEG).rowsBetween(Window.unboundedPreceding, -1)
    offsets = seg_sums.select(
        *groups,
        _SEG,
        *[F.coalesce(F.sum(f"_seg_{w}").over(before), F.lit(0)).alias(f"_off_{w}") for w in weights],
    )
    within = Window.partitionBy(_SEG, *groups).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    out = tagged.join(broadcast_if_small(offsets), on=[_SEG, *groups], how="inner")
    return out.select(
        *df.columns,
        *[(F.col(f"_off_{w}") + F.sum(w).over(within)).alias(f"cum_{w}") for w in weights],
    )


def value_counts(df: DataFrame, value: Column, group_cols: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One row per group and distinct non-NULL value: value and n, its number of rows."""
    return (
        df.select(*group_cols, value.alias("value"))
        .where(F.col("value").isNotNull())
        .groupBy(*group_cols, "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def freeze_small(df: DataFrame) -> DataFrame:
    """A small table frozen for reuse: a local relation when tiny, else a reliable checkpoint, so
    every later use sees the same rows even if its source is not deterministic."""
    return _freeze_rows(df)[0]


def _freeze_rows(df: DataFrame):
    """freeze_small, also returning the rows when they were small enough to hold (else None)."""
    head = df.limit(LOCAL_ROWS + 1).collect()
    if len(head) <= LOCAL_ROWS:
        return F.broadcast(df.sparkSession.createDataFrame(head, df.schema)), head
    return checkpointed(df), None


def _select_ranks(ranked: DataFrame, targets: DataFrame, keys: list[str]) -> DataFrame:
    """Interpolated value per target from ranked value counts (value, n, before, cum_n) and
    targets (keys, h, r_lo, r_hi, frac) whose ranks are relative to the ranked rows."""
    t = broadcast_if_small(targets).alias("t")
    r = ranked.alias("r")
    hit_lo = (F.col("r.before") <= F.col("t.r_lo")) & (F.col("t.r_lo") < F.col("r.cum_n"))
    hit_hi = (F.col("r.before") <= F.col("t.r_hi")) & (F.col("t.r_hi") < F.col("r.cum_n"))
    cond = _and([F.col(f"t.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys] + [hit_lo | hit_hi])
    joined = r.join(t, on=cond, how="inner").select(
        *[F.col(f"t.{k}").alias(k) for k in keys],
        F.col("t.frac").alias("frac"),
        F.when(hit_lo, F.col("r.value")).cast("double").alias("v_lo"),
        F.when(hit_hi, F.col("r.value")).cast("double").alias("v_hi"),
    )
    return joined.groupBy(*keys).agg(
        (F.max("v_lo") + F.first("frac") * (F.max("v_hi") - F.max("v_lo"))).alias("quantile")
    )


def _rank_targets(totals: DataFrame, keys: list[str], offset: str | None = None) -> DataFrame:
    """0-based ranks floor(h) and ceil(h) of h = prob * (total - 1), minus an optional offset."""
    h = F.col("prob") * (F.col("total") - 1)
    shift = F.col(offset) if offset else F.lit(0)
    return totals.select(
        *keys,
        (F.floor(h) - shift).alias("r_lo"),
        (F.ceil(h) - shift).alias("r_hi"),
        (h - F.floor(h)).alias("frac"),
    )


def exact_quantiles_full(
    df: DataFrame,
    value: Column,
    probs: list[float],
    group_cols: list[str] | tuple[str, ...] = (),
    segments: int | None = None,
) -> DataFrame:
    """Exact quantiles by ranking every distinct value of every group."""
    if not group_cols:
        return _ungrouped(exact_quantiles_full, df, value, probs, segments)
    groups = list(group_cols)
    counts = value_counts(df, value, groups)
    ranked = running_totals(counts, "value", ["n"], groups, segments=segments).withColumn(
        "before", F.col("cum_n") - F.col("n")
    )
    p = F.explode(F.array(*[F.lit(float(x)) for x in probs])).alias("prob")
    totals = counts.groupBy(*groups).agg(F.sum("n").alias("total")).select(*groups, "total", p)
    targets = _rank_targets(totals, groups + ["prob"])
    exploded = ranked.select("*", p)
    return _select_ranks(exploded, targets, groups + ["prob"])


def quantile_sketch(value: str | Column, probs: list[float], accuracy: int = 10_000) -> Column:
    """Aggregate whose result brackets each target rank for quantiles_from_sketch: approximate
    values a few thousandths of n below and above every p."""
    margin = 3.0 / accuracy
    lows = [max(float(p) - margin, 0.0) for p in probs]
    highs = [min(float(p) + margin, 1.0) for p in probs]
    return F.percentile_approx(value, lows + highs, accuracy)


def exact_quantiles(
    df: DataFrame,
    value: Column,
    probs: list[float],
    group_cols: list[str] | tuple[str, ...] = (),
    segments: int | None = None,
    accuracy: int = 10_000,
) -> DataFrame:
    """Exact quantiles by linear interpolation between order statistics at rank p(n-1), 0-based.

    NULL values are ignored (map NaN to NULL first if NaN should be). Returns one row per group
    and p: group columns, ``prob`` and ``quantile``; groups without values give no rows.

    A quantile sketch first brackets every target rank between two values whose ranks differ by
    a few thousandths of n. Rows below a bracket are only counted; rows inside it are ranked
    exactly. So only a thin band of each group is shuffled and sorted, however many distinct values
    the column has (timestamps, waits). If a bracket ever misses its target, every value is ranked
    instead."""
    if not group_cols:
        return _ungrouped(exact_quantiles, df, value, probs, segments, accuracy)
    groups = list(group_cols)
    data = df.select(*groups, value.alias("value")).where(F.col("value").isNotNull())
    sketch = data.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("total"), quantile_sketch("value", probs, accuracy).alias("b")
    )
    return quantiles_from_sketch(data, sketch, probs, groups, segments)


def quantiles_from_sketch(
    data: DataFrame,
    sketch: DataFrame,
    probs: list[float],
    group_cols: list[str],
    segments: int | None = None,
) -> DataFrame:
    """exact_quantiles from a sketch already computed: data holds the group columns and non-NULL
    ``value``; sketch holds, per group, ``total`` (its values) and ``b`` (quantile_sketch over the
    same probs). Lets a caller fold the sketch into an aggregation it runs anyway."""
    groups = list(group_cols)
    keys = groups + ["prob"]
    bands = quantile_bands(sketch, probs, groups)
    # The sketch returns values of the column's own type, so bounds compare exactly.
    v = F.col("value")
    position = F.when(v < F.col("lo"), -1).when(v > F.col("hi"), 1).otherwise(0)
    located = data.join(bands.select(*keys, "lo", "hi"), on=groups, how="inner")
    tallies = (
        located.groupBy(*keys, position.alias("position"), F.when(position == 0, F.col("value")).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    tallies = checkpointed(tallies)
    below = tallies.where(F.col("position") == -1).groupBy(*keys).agg(F.sum("n").alias("below"))
    band = tallies.where(F.col("position") == 0).select(*keys, "value", "n")
    return quantiles_from_bands(data, bands, below, band, probs, groups, segments)


def quantile_bands(sketch: DataFrame, probs: list[float], group_cols: list[str]) -> DataFrame:
    """Per group and p, the values ``lo`` and ``hi`` between which a sketch places the quantile, with
    the group's ``total``."""
    groups = list(group_cols)
    k = len(probs)
    return freeze_small(
        sketch.select(
            *groups,
            "total",
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(float(p)).alias("prob"),
                            F.col("b")[i].alias("lo"),
                            F.col("b")[k + i].alias("hi"),
                        )
                        for i, p in enumerate(probs)
                    ]
                )
            ),
        )
    )


def quantiles_from_bands(
    data: DataFrame,
    bands: DataFrame,
    below: DataFrame,
    band: DataFrame,
    probs: list[float],
    group_cols: list[str],
    segments: int | None = None,
) -> DataFrame:
    """exact_quantiles once the values are placed: below holds, per group and p, how many values lie
    under quantile_bands; band holds the distinct ``value``s inside them, each with ``n``, its rows."""
    groups = list(group_cols)
    keys = groups + ["prob"]
    band_size = band.groupBy(*keys).agg(F.sum("n").alias("band"))
    targets, rows = _freeze_rows(
        _rank_targets(
            bands.select(*keys, "total")
            .join(below, keys, "left")
            .join(band_size, keys, "left")
            .fillna(0, ["below", "band"]),
            keys + ["band"],
            offset="below",
        )
    )
    if rows is not None:
        misses = any(r["r_lo"] < 0 or r["r_hi"] >= r["band"] for r in rows)
        # The bands hold at most this many distinct values, which sizes their segments.
        if segments is None:
            segments = max(1, -(-sum(r["band"] for r in rows) // ROWS_PER_SEGMENT))
    else:
        misses = targets.where((F.col("r_lo") < 0) | (F.col("r_hi") >= F.col("band"))).limit(1).count() > 0
    if misses:
        return exact_quantiles_full(data, F.col("value"), probs, groups, segments)
    ranked = running_totals(band, "value", ["n"], keys, segments=segments).withColumn(
        "before", F.col("cum_n") - F.col("n")
    )
    return _select_ranks(ranked, targets.drop("band"), keys)


_ALL = "_all"


def _ungrouped(fn, df: DataFrame, value: Column, probs: list[float], *args) -> DataFrame:
    """Run a grouped quantile function with one constant group, so every join is an equi-join."""
    out = fn(df.select(F.lit(0).alias(_ALL), value.alias("_value")), F.col("_value"), probs, [_ALL], *args)
    return out.drop(_ALL)


def _and(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out
