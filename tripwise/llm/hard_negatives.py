"""Hard negatives for contrastive training, by packed integer products.

Components are scaled and rounded down to whole numbers, so scores are exact integers. Several
candidates' components, made non-negative by a bias, share one wide number in separate fields. One
multiplication by an anchor's component then serves all of them, and the sum over the components is
taken apart into the exact score of each (Kronecker substitution).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.llm.scratch import Scratch
from tripwise.llm.tiles import Best, blocks, finite, first_copies, matrix, tiles, values

#: Bits of a whole number that a double holds exactly.
_WIDE = 53
_LOWEST = -(1 << 63)


def packed_scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """The exact inner products of whole-number rows, as 64-bit integers (the nearest ones beyond).

    The width of a field follows from the numbers at hand. Where one score alone would not fit in a
    double, Python's unbounded integers take its place."""
    bias = -candidates.min(initial=0)
    reach = np.abs(anchors).sum(axis=1).max(initial=0) * (candidates.max(initial=0) + bias)
    bits = int(reach).bit_length() + 1
    fields = _WIDE // bits
    if not fields:
        whole = np.frompyfunc(int, 1, 1)
        return np.clip(whole(anchors) @ whole(candidates).T, _LOWEST + 1, (1 << 63) - 1).astype(np.int64)
    each = -(-len(candidates) // fields)
    wide = np.zeros((each, candidates.shape[1]))
    for k in range(fields):
        part = candidates[k * each : (k + 1) * each]
        wide[: len(part)] += (part + bias) * 2.0 ** (bits * k)
    middle = 1 << (bits - 1)
    sums = (anchors @ wide.T).astype(np.int64) + sum(middle << (bits * k) for k in range(fields))
    own = (bias * anchors.sum(axis=1)).astype(np.int64)[:, None] + middle
    return np.concatenate([((sums >> (bits * k)) & ((1 << bits) - 1)) - own for k in range(fields)], axis=1)[:, : len(candidates)]


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict, np.ndarray, np.ndarray, np.ndarray]]:
    """The anchor block's number and row, the candidates' ids, whether labels are equal, and scores."""
    for batch in batches:
        for i in range(len(batch)):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            alike = np.equal.outer(values(row["q_label"]), values(row["c_label"])).astype(bool)
            scores = packed_scores(matrix(row["q_embedding"]), matrix(row["c_embedding"]))
            yield row["q_block"].as_py(), row, values(row["c_id"]), alike, scores


def _found(best: Best, names: list[str], *keys: np.ndarray) -> pa.RecordBatch:
    """The finds of a block; keys hold columns that name each search."""
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (*(k[best.search] for k in keys), best.id, best.score)], names)


def _positives(most: int):
    names = ["anchor_id", "positive_id", "positive_score"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, best = None, None, None
        for now, row, others, alike, scores in _tiles(batches):
            if now != block:
                if best is not None:
                    yield _found(best, names, ids)
                block, ids = now, values(row["q_id"])
                best = Best(len(ids), most, _LOWEST)
            fits = alike & ~np.equal.outer(ids, others)
            bar = best.raised(np.where(fits, scores, _LOWEST))
            a, c = np.nonzero(fits & (scores >= bar[:, None]))
            best.add(a, scores[a, c], others[c])
        if best is not None:
            yield _found(best, names, ids)

    return search


def _negatives(most: int, least_percent: int, most_percent: int):
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]

    def bounds(lists: pa.ListScalar) -> tuple[np.ndarray, ...]:
        """Anchor row, id and score of each positive of a block, and the scores that fit it."""
        anchor = np.repeat(np.arange(len(lists.values)), lists.values.value_lengths().to_numpy())
        ids, scores = (x.to_numpy(zero_copy_only=False) for x in lists.values.flatten().flatten())
        low = [-(-least_percent * s // 100) for s in scores.tolist()]
        high = [most_percent * s // 100 for s in scores.tolist()]
        return anchor, ids, scores, np.array(low, dtype=np.int64), np.array(high, dtype=np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, keys, best = None, (), None
        for now, row, others, alike, scores in _tiles(batches):
            if now != block:
                if best is not None:
                    yield _found(best, names, *keys)
                block = now
                anchor, positive, score, low, high = bounds(row["q_positives"])
                keys = (values(row["q_id"])[anchor], positive, score)
                best = Best(len(anchor), most, _LOWEST)
            unlike = np.where(alike, _LOWEST, scores)
            # One positive of each anchor at a time, so that no table is larger than the tile.
            place = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
            for k in range(place.max(initial=-1) + 1):
                these = np.flatnonzero(place == k)
                near = unlike[anchor[these]]
                near[(near < low[these, None]) | (near > high[these, None])] = _LOWEST
                nth = near.shape[1] - most
                bar = best.bar[these]
                if nth >= 0 and (bar == _LOWEST).any():
                    bar = np.maximum(bar, np.partition(near, nth, axis=1)[:, nth])
                a, c = np.nonzero((near >= bar[:, None]) & (near != _LOWEST))
                best.add(these[a], near[a, c], others[c])
        if best is not None:
            yield _found(best, names, *keys)

    return search


def _whole(x: Column) -> Column:
    """x rounded down, as a double. Huge numbers are whole already and only have to stay finite."""
    huge = F.greatest(F.least(x, F.lit(1e100)), F.lit(-1e100))
    return F.when(F.abs(x) < 2.0**52, F.floor(x).cast("double")).otherwise(huge)


def _first(found: DataFrame, keys: list[str], score: str, id_: str, most: int) -> DataFrame:
    """The best finds over all tasks, with their rank."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), id_))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)


def hard_negatives(
    embeddings: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as its positives do.

    A row's score is its inner product with the anchor, over components of floor(scale * x). The
    positives of each row that the condition `anchors` selects are the other rows of its label with
    the highest scores. For each positive, the negatives are the highest-scoring rows of other
    labels between least_percent and most_percent of its score. Smaller ids win ties.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    The result is exact: every row is compared.

    Rows without id or label take no part, nor do vectors that are null or empty or hold a null or
    non-finite number; vectors of different lengths don't meet. Where fewer rows fit, all are
    returned, and a positive without any gets no row. A row that repeats id, label and vector counts
    once; an id with several rows is never its own positive. Of several anchors with one id, the one
    of the smallest label and vector counts. An empty table gives an empty result."""
    scratch = Scratch(embeddings.sparkSession, "hard_negatives")
    vector = F.col(vector_column).cast("array<double>")
    rows = embeddings.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(label_column).alias("label"),
        vector.alias("embedding"),
        F.coalesce(anchors, F.lit(False)).alias("asked"),
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite("embedding"))
    rows = rows.withColumn("embedding", F.transform("embedding", lambda x: _whole(x * scale)))
    asked = rows.where("asked").groupBy("id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("id", "row.*")
    most = max(positives + 1, negatives)
    candidates = blocks(first_copies(rows.drop("asked").distinct(), ["label", "embedding"], most), scratch)
    near = tiles(blocks(asked, scratch), candidates).mapInArrow(
        _positives(positives), "anchor_id long, positive_id long, positive_score long"
    )
    chosen = _first(near, ["anchor_id"], "positive_score", "positive_id", positives)
    pairs = chosen.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")
    )
    found = tiles(blocks(asked.join(pairs, "id"), scratch), candidates).mapInArrow(
        _negatives(negatives, least_percent, most_percent),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
