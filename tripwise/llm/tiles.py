"""Products of two sets of vectors, block against block.

Both sets are packed into blocks of rows. A grid of cells deals the blocks to tasks: a block of the
first set goes to every cell of one grid row, a block of the second to every cell of one column, so
any two blocks meet in exactly one cell. A task holds two blocks at a time and the best finds so far
of the first one, whatever the sizes of the sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.llm.scratch import Scratch

#: Most vectors in a block.
BLOCK = 2048


def finite(vector: str) -> Column:
    """Whether a vector has components and none of them is null, infinite or NaN."""
    known = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(known & (F.size(vector) > 0), F.lit(False))


def first_copies(rows: DataFrame, keys: list[str], most: int) -> DataFrame:
    """Of rows that agree in the keys, those with the smallest ids, `most` at the most.

    Equal vectors have equal scores and smaller ids win ties, so the others can't be among the best
    `most` of any search. Spark applies the limit before the shuffle too, so no group is gathered."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("id"))
    return rows.withColumn("place", place).where(F.col("place") <= most).drop("place")


def blocks(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """Pack rows with an `embedding` into blocks of vectors of equal length.

    Returns the block's number and length, and every column of the rows as an array. The blocks are
    written, so that a task that runs again finds the same ones."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(v) for v in batch.column("embedding")], dtype=np.int64)
            for length in np.unique(lengths):
                alike = batch.filter(pa.array(lengths == length))
                for at in range(0, len(alike), BLOCK):
                    part = alike.slice(at, BLOCK)
                    whole = [pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), pa.concat_arrays([c])) for c in part.columns]
                    yield pa.RecordBatch.from_arrays([pa.array([length]), *whole], ["length", *part.schema.names])

    columns = ", ".join(f"{f.name} array<{f.dataType.simpleString()}>" for f in rows.schema)
    packed = rows.mapInArrow(pack, f"length long, {columns}")
    return scratch.keep(packed.withColumn("block", F.monotonically_increasing_id()))


def tiles(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Every block of the queries beside every block of the candidates with vectors as long.

    Columns get the prefixes q_ and c_. The blocks that meet one query block in a task follow each
    other."""
    parts = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    side = math.ceil(math.sqrt(parts))
    every = F.explode(F.sequence(F.lit(0), F.lit(side - 1)))
    own = F.pmod(F.hash("block"), F.lit(side))
    left = queries.select(*(F.col(c).alias(f"q_{c}") for c in queries.columns), own.alias("grid_row"), every.alias("grid_column"))
    right = candidates.select(*(F.col(c).alias(f"c_{c}") for c in candidates.columns), every.alias("grid_row"), own.alias("grid_column"))
    right = right.withColumnRenamed("c_length", "q_length")
    return left.hint("merge").join(right, ["grid_row", "grid_column", "q_length"])


def matrix(vectors: pa.ListScalar) -> np.ndarray:
    """The vectors of a block as the rows of a matrix of doubles."""
    lists = vectors.values
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def values(column: pa.ListScalar) -> np.ndarray:
    """The values that a block holds of a column."""
    return column.values.to_numpy(zero_copy_only=False)


class Best:
    """The highest scores of each of several searches, ties to the smaller id."""

    def __init__(self, searches: int, most: int, lowest: float | int):
        self._most = most
        self._lowest = lowest
        self.search = np.empty(0, dtype=np.int64)
        self.score = np.empty(0, dtype=type(lowest))
        self.id = np.empty(0, dtype=np.int64)
        #: What a score must reach to enter, by search.
        self.bar = np.full(searches, lowest)

    def add(self, search: np.ndarray, score: np.ndarray, id_: np.ndarray) -> None:
        search = np.concatenate([self.search, search])
        score = np.concatenate([self.score, score])
        id_ = np.concatenate([self.id, id_])
        order = np.lexsort((id_, -score, search))
        search, score, id_ = search[order], score[order], id_[order]
        first = np.searchsorted(search, search)
        place = np.arange(len(search)) - first
        keep = place < self._most
        self.search, self.score, self.id = search[keep], score[keep], id_[keep]
        full = place == self._most - 1
        self.bar[search[full]] = score[full]

    def raised(self, scores: np.ndarray) -> np.ndarray:
        """The bar of each search, given the scores (or lower bounds of them) of a tile's columns."""
        if scores.shape[1] < self._most or (self.bar > self._lowest).all():
            return self.bar
        nth = scores.shape[1] - self._most
        return np.maximum(self.bar, np.partition(scores, nth, axis=1)[:, nth])
