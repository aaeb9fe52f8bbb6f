"""The nearest vectors of many queries by inner product, by tiles of small integers.

Vectors are rounded to signed 8-bit integers with one scale each. The product of two blocks of such
codes gives every inner product of a tile with a bound of its rounding error. Only pairs whose upper
bound reaches the lower bounds of enough others are computed again from the original numbers, and
the finds of a query's tiles are merged by a heap.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.llm.scratch import Scratch
from tripwise.llm.tiles import Best, blocks, finite, first_copies, matrix, tiles, values

#: Pairs computed exactly at a time.
_PAIRS = 1 << 16


def _codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes, their scales, the length of what rounding left over, and the vectors' lengths."""
    scale = np.abs(vectors).max(axis=1) / 127
    scale[scale == 0] = 1
    codes = np.rint(vectors / scale[:, None]).astype(np.int8)
    rest = np.linalg.norm(vectors - codes * scale[:, None], axis=1)
    return codes, scale, rest, np.linalg.norm(vectors, axis=1)


def _bounds(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every row of a and of b, their inner product by codes and how far it can be off."""
    a_codes, a_scale, a_rest, a_norm = _codes(a)
    b_codes, b_scale, b_rest, b_norm = _codes(b)
    # Sums of products of codes are whole numbers, which floats of the chosen width hold exactly.
    exact = np.float32 if a.shape[1] * 127**2 < 1 << 24 else np.float64
    product = (a_codes.astype(exact) @ b_codes.astype(exact).T).astype(np.float64)
    product *= a_scale[:, None]
    product *= b_scale
    off = np.outer(a_norm, b_rest + 1e-12 * b_norm) + np.outer(a_rest, b_norm + b_rest)
    return product, off


def _search(most: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, queries, best = None, None, None, None

        def found() -> Iterator[pa.RecordBatch]:
            if best is not None and len(best.id):
                starts = np.flatnonzero(np.diff(best.search, prepend=-1))
                offsets = pa.array(np.append(starts, len(best.id)), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (best.score, best.id)]
                yield pa.RecordBatch.from_arrays([pa.array(ids[best.search[starts]]), *lists], ["query_id", "scores", "ids"])

        for batch in batches:
            for i in range(len(batch)):
                if batch.column("q_block")[i].as_py() != block:
                    yield from found()
                    block = batch.column("q_block")[i].as_py()
                    ids, queries = values(batch.column("q_id")[i]), matrix(batch.column("q_embedding")[i])
                    best = Best(len(ids), most, float("-inf"))
                others, candidates = values(batch.column("c_id")[i]), matrix(batch.column("c_embedding")[i])
                product, off = _bounds(queries, candidates)
                own = np.equal.outer(ids, others)
                bar = best.raised(np.where(own, -np.inf, product - off))
                row, column = np.nonzero(~(product + off < bar[:, None]) & ~own)
                for at in range(0, len(row), _PAIRS):
                    r, c = row[at : at + _PAIRS], column[at : at + _PAIRS]
                    best.add(r, (queries[r] * candidates[c]).sum(axis=1), others[c])
        yield from found()

    return search


def _merge(most: int):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = []
            for lists in batch.column("lists").to_pylist():
                runs = [[(-s, i) for s, i in zip(x["scores"], x["ids"])] for x in lists]
                nearest.append([{"vec_id": i, "score": -s} for s, i in islice(heapq.merge(*runs), most)])
            kind = pa.list_(pa.struct([("vec_id", pa.int64()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column("query_id"), pa.array(nearest, kind)], ["query_id", "nearest"])

    return merge


def nearest_vectors(
    embeddings: DataFrame,
    queries: Column,
    most: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """For each row that the condition `queries` selects, the `most` other rows of the largest inner product.

    Returns query_id, rank (from 1), vec_id and score, the inner product in double precision; of
    equal scores the smaller id comes first. The result is exact: every row is compared.

    Vectors that are null, empty or all zeros or hold a null or non-finite number take no part, nor
    do rows without an id. Vectors of different lengths don't meet. A query with fewer candidates
    gets them all, one without any gets no row. A row that repeats both id and vector counts once. If an
    id has several vectors, each is a candidate, but never for a query of that id, and the query is
    the smallest of them. An empty table gives an empty result."""
    scratch = Scratch(embeddings.sparkSession, "nearest_vectors")
    rows = embeddings.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast("array<double>").alias("embedding"),
        F.coalesce(queries, F.lit(False)).alias("asked"),
    ).where(F.col("id").isNotNull() & finite("embedding") & F.exists("embedding", lambda x: x != 0))
    asked = rows.where("asked").groupBy("id").agg(F.min("embedding").alias("embedding"))
    candidates = first_copies(rows.select("id", "embedding").distinct(), ["embedding"], most + 1)
    found = tiles(blocks(asked, scratch), blocks(candidates, scratch)).mapInArrow(
        _search(most), "query_id long, scores array<double>, ids array<long>"
    )
    # A query has at most one list for each column of the grid.
    merged = found.groupBy("query_id").agg(F.collect_list(F.struct("scores", "ids")).alias("lists")).mapInArrow(
        _merge(most), "query_id long, nearest array<struct<vec_id: long, score: double>>"
    )
    ranked = merged.select("query_id", F.posexplode("nearest").alias("place", "near"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), "near.vec_id", "near.score")
