"""Spans of a text (kind, start, end) as Spark columns; positions count code points, end exclusive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lengths added up in one go; longer lists are added up in two levels.
_BLOCK = 256


def _running(values: Column, start: Column) -> Column:
    """start, and start plus the sum of the first value, of the first two, and so on."""
    return F.aggregate(values, F.array(start), lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)))


def running_totals(values: Column) -> Column:
    """For each value, the sum of all values before it."""
    zero = F.lit(0).cast("long")
    firsts = F.sequence(F.lit(0), F.greatest(F.size(values) - 1, F.lit(0)), F.lit(_BLOCK))
    blocks = F.transform(firsts, lambda at: F.slice(values, at + 1, F.lit(_BLOCK)))
    sums = F.transform(blocks, lambda block: F.aggregate(block, zero, lambda total, x: total + x))
    return F.flatten(F.zip_with(blocks, F.slice(_running(sums, zero), F.lit(1), F.size(blocks)), _block_totals))


def _block_totals(block: Column, start: Column) -> Column:
    return F.slice(_running(block, start), F.lit(1), F.size(block))


def matches(text: Column, pattern: str) -> Column:
    """Every match of a pattern that has no empty match: start, end, value, and the text just before
    and just after it (`left`, `right`), from the leftmost on and without overlaps."""
    gaps = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    lengths = F.zip_with(gaps, found, lambda gap, value: F.length(gap).cast("long") + F.coalesce(F.length(value), F.lit(0)))
    return F.zip_with(
        F.arrays_zip(gaps.alias("gap"), running_totals(lengths).alias("before")),
        found,
        lambda at, value: F.when(
            value.isNotNull(),
            F.struct(
                (at["before"] + F.length(at["gap"])).alias("start"),
                (at["before"] + F.length(at["gap"]) + F.length(value)).alias("end"),
                value.alias("value"),
                F.right(at["gap"], F.lit(40)).alias("left"),
            ),
        ),
    )


def listed(spans: Column, kinds: Sequence[str]) -> Column:
    """`kind:start:end` of each span, joined by commas, by start and then in the order of kinds."""
    places = F.create_map(*[F.lit(x) for place, kind in enumerate(kinds) for x in (kind, place)])
    ordered = F.array_sort(
        F.transform(spans, lambda s: F.struct(s["start"], places[s["kind"]].alias("place"), s["end"], s["kind"]))
    )
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
