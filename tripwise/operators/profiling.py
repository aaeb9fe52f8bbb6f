"""Profiling trip tables: schemas, missing values, summary statistics and box-plot numbers.

Every profile is one aggregation pass over the table that yields a single row, which is then
turned into one row per column with ``inline``; nothing is collected to the driver. A value is
missing when NULL, or NaN in a floating column; blank strings are values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.functions import epoch_micros, is_missing, whole_miles
from tripwise.operators.ranking import (
    exact_quantiles,
    freeze_small,
    quantile_bands,
    quantile_sketch,
    quantiles_from_bands,
    quantiles_from_sketch,
    value_counts,
)
from tripwise.storage import checkpointed

NUMERIC_TYPES = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType)
TIME_TYPES = (T.TimestampNTZType, T.TimestampType)


def _present_counts(df: DataFrame) -> DataFrame:
    """One row: _rows and, per column i, _nn_i, its non-missing values."""
    return df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(~is_missing(F.col(f"`{f.name}`"), f.dataType)).alias(f"_nn_{i}") for i, f in enumerate(df.schema.fields)],
    )


def profile_schema(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: table_name, position (1-based), column_name, data_type as Spark names
    it, non_missing and rows."""
    counts = _present_counts(df)
    rows = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_nn_{i}").alias("non_missing"),
            F.col("_rows").alias("rows"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return counts.select(F.inline(F.array(*rows)))


def profile_non_null_counts(df: DataFrame, table_name: str) -> DataFrame:
    return profile_schema(df, table_name).select("table_name", "column_name", "non_missing")


def profile_null_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Columns holding at least one missing value, with that count."""
    return (
        profile_schema(df, table_name)
        .select("table_name", "column_name", (F.col("rows") - F.col("non_missing")).alias("missing"))
        .where(F.col("missing") > 0)
    )


def any_missing(df: DataFrame):
    return reduce(lambda a, b: a | b, [is_missing(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields])


def profile_null_rows(df: DataFrame, table_name: str) -> DataFrame:
    """One row: table_name, rows, rows_with_missing."""
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(any_missing(df)).alias("rows_with_missing")).select(
        F.lit(table_name).alias("table_name"), "rows", "rows_with_missing"
    )


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, column_name, data_type, rows, non_missing, missing."""
    return profile_schema(df, "").select(
        "position",
        "column_name",
        "data_type",
        "rows",
        "non_missing",
        (F.col("rows") - F.col("non_missing")).alias("missing"),
    )


def schema_drift(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Column-by-column comparison of two layouts: positions and types in each, and whether the
    types agree. Works on schemas alone; no data is read."""
    spark = current.sparkSession
    cur = {f.name: (i + 1, f.dataType.simpleString()) for i, f in enumerate(current.schema.fields)}
    old = {f.name: (i + 1, f.dataType.simpleString()) for i, f in enumerate(legacy.schema.fields)}
    names = list(cur) + [n for n in old if n not in cur]
    rows = [
        (
            n,
            cur.get(n, (None, None))[0],
            cur.get(n, (None, None))[1],
            old.get(n, (None, None))[0],
            old.get(n, (None, None))[1],
            n in cur and n in old and cur[n][1] == old[n][1],
        )
        for n in names
    ]
    return spark.createDataFrame(
        rows,
        "column_name string, current_position int, current_type string, legacy_position int, "
        "legacy_type string, same_type boolean",
    )


def describe_columns(df: DataFrame) -> list[tuple[str, bool]]:
    """The numeric and timestamp columns, with whether each is a timestamp."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, NUMERIC_TYPES):
            out.append((f.name, False))
        elif isinstance(f.dataType, TIME_TYPES):
            out.append((f.name, True))
    return out


def _as_number(name: str, is_time: bool):
    if is_time:
        return epoch_micros(F.col(f"`{name}`")).cast("double") / F.lit(1e6)
    return F.nanvl(F.col(f"`{name}`").cast("double"), F.lit(None).cast("double"))


def _quartiles_by_column(numbers: DataFrame, names: list[str], sketch: DataFrame, probs: list[float]) -> DataFrame:
    """Exact quantiles of the columns v0, v1, ... of numbers, which names lists, from their sketches."""
    bands = quantile_bands(sketch, probs, ["column_name"])
    if bands.isEmpty():
        return bands.select("column_name", "prob", F.lit(None).cast("double").alias("quantile"))
    places = [(r["column_name"], r["prob"], F.col(f"v{names.index(r['column_name'])}"), r["lo"], r["hi"]) for r in bands.collect()]

    def keyed(name: str, prob: float, more: Column) -> Column:
        return F.struct(F.lit(name).alias("column_name"), F.lit(prob).alias("prob"), more)

    under = [keyed(name, p, F.count_if(v < lo).alias("below")) for name, p, v, lo, _ in places]
    inside = [F.when(v.between(lo, hi), keyed(name, p, v.alias("value"))) for name, p, v, lo, hi in places]
    below = numbers.agg(F.array(*under).alias("counts")).select(F.inline("counts"))
    band = numbers.select(F.inline(F.array_compact(F.array(*inside)))).groupBy("column_name", "prob", "value").agg(F.count(F.lit(1)).alias("n"))
    stacked = numbers.select(F.inline(F.array(*(F.struct(F.lit(n).alias("column_name"), F.col(f"v{i}").alias("value")) for i, n in enumerate(names)))))
    return quantiles_from_bands(stacked.where("value IS NOT NULL"), bands, checkpointed(below), checkpointed(band), probs, ["column_name"])


def profile_describe(df: DataFrame, quartiles: tuple[float, float, float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """count, mean, std (sample), min, exact q1/median/q3 and max per numeric or timestamp column.

    Timestamps are epoch seconds of the wall clock, with std NULL (their mean comes from an exact
    sum of microseconds). Missing values are ignored; with no values every statistic but count is
    NULL. The table is read three times and never turned into a row per value: for the moments with a
    quantile sketch of every column, to count the values below the thin band around each quartile, and
    to pick out the values inside it, which are then ranked."""
    cols = describe_columns(df)
    probs = list(quartiles)
    times = [i for i, (_, is_time) in enumerate(cols) if is_time]
    numbers = df.select(
        *(_as_number(n, t).alias(f"v{i}") for i, (n, t) in enumerate(cols)),
        *(epoch_micros(F.col(f"`{cols[i][0]}`")).alias(f"micros{i}") for i in times),
    )

    def moments(i: int) -> Column:
        v, micros = F.col(f"v{i}"), F.col(f"micros{i}")
        mean, std = F.avg(v), F.stddev_samp(v)
        if i in times:
            mean = F.try_divide(F.sum(micros.cast("decimal(38,0)")).cast("double"), F.count(micros)) / F.lit(1e6)
            std = F.lit(None).cast("double")
        stats = {"total": F.count(v), "mean": mean, "std": std, "min": F.min(v), "max": F.max(v), "b": quantile_sketch(v, probs)}
        return F.struct(F.lit(cols[i][0]).alias("column_name"), *(stat.alias(name) for name, stat in stats.items()))

    one_row = numbers.agg(F.array(*(moments(i) for i in range(len(cols)))).alias("columns"))
    summary = freeze_small(one_row.select(F.inline("columns")).where("total > 0"))
    q = _quartiles_by_column(numbers, [n for n, _ in cols], summary.select("column_name", "total", "b"), probs)
    wide = q.groupBy("column_name").agg(
        *[F.max(F.when(F.col("prob") == p, F.col("quantile"))).alias(name) for p, name in zip(quartiles, ("q1", "median", "q3"))]
    )
    names = df.sparkSession.createDataFrame([(n,) for n, _ in cols], "column_name string")
    return (
        names.join(summary, "column_name", "left")
        .join(wide, "column_name", "left")
        .select(
            "column_name",
            F.coalesce(F.col("total"), F.lit(0)).alias("count"),
            "mean",
            "std",
            "min",
            "q1",
            "median",
            "q3",
            "max",
        )
    )


def box_fences(values: DataFrame, value_col: str = "whole_miles", whis: float = 1.5) -> DataFrame:
    """One row: rows, q1, median, q3, iqr, and the fences q1 - whis*iqr and q3 + whis*iqr.

    The row count comes from the same aggregation as the quantile sketch."""
    probs = [0.25, 0.5, 0.75]
    data = values.select(F.lit(0).alias("_all"), F.col(value_col).alias("value")).where(F.col("value").isNotNull())
    summary = freeze_small(
        data.groupBy("_all").agg(F.count(F.lit(1)).alias("total"), quantile_sketch("value", probs).alias("b"))
    )
    q = quantiles_from_sketch(data, summary, probs, ["_all"])

    def quartile(p: float):
        return q.where(F.col("prob") == p).select("quantile").scalar()

    rows = summary.select(F.sum("total")).scalar()
    return (
        values.sparkSession.range(1)
        .select(
            F.coalesce(rows, F.lit(0)).cast("bigint").alias("rows"),
            quartile(0.25).alias("q1"),
            quartile(0.5).alias("median"),
            quartile(0.75).alias("q3"),
        )
        .withColumn("iqr", F.col("q3") - F.col("q1"))
        .withColumn("low_fence", F.col("q1") - whis * F.col("iqr"))
        .withColumn("high_fence", F.col("q3") + whis * F.col("iqr"))
    )


def whole_mile_values(landing: DataFrame) -> DataFrame:
    return landing.select(whole_miles("trip_miles").alias("whole_miles"))


def boxplot_stats(values: DataFrame, value_col: str = "whole_miles", whis: float = 1.5) -> DataFrame:
    """Quartiles and whisker ends: the furthest data values within the fences."""
    fences = checkpointed(box_fences(values, value_col, whis))
    counts = value_counts(values, F.col(value_col))
    v = F.col("value")
    low, high = fences.select("low_fence").scalar(), fences.select("high_fence").scalar()
    ends = counts.agg(
        F.min(F.when(v >= low, v)).alias("lower_whisker"),
        F.max(F.when(v <= high, v)).alias("upper_whisker"),
    )
    return fences.select(
        "rows",
        "q1",
        "median",
        "q3",
        "iqr",
        ends.select(F.col("lower_whisker").cast("bigint")).scalar().alias("lower_whisker"),
        ends.select(F.col("upper_whisker").cast("bigint")).scalar().alias("upper_whisker"),
    )


def boxplot_outliers(values: DataFrame, value_col: str = "whole_miles", whis: float = 1.5) -> DataFrame:
    """Distinct values strictly beyond the fences, with their row counts."""
    fences = checkpointed(box_fences(values, value_col, whis))
    counts = value_counts(values, F.col(value_col))
    v = F.col("value")
    low, high = fences.select("low_fence").scalar(), fences.select("high_fence").scalar()
    return counts.where((v < low) | (v > high)).select(v.alias(value_col), F.col("n").alias("trips"))


def histogram(values: DataFrame, value_col: str = "whole_miles") -> DataFrame:
    return values.groupBy(value_col).agg(F.count(F.lit(1)).alias("trips"))
