"""Embeddings that point almost the same way, by binary codes of randomly rotated vectors.

A vector is turned by fixed random rotations and only the signs of its coordinates are kept, with
one correction factor (Gao and Long, "RaBitQ", 2024). Parts of the code are the keys of hash tables
in which close vectors meet. For a pair that meets, the code of one and the rotated coordinates of
the other give an unbiased estimate of their cosine with a confidence bound; the exact cosine is
computed only where that bound reaches the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm.components import components
from tripwise.llm.scratch import Scratch

#: Probability that a pair at the threshold meets in no table.
MISSED = 1e-6
#: Width of the confidence bound, in standard errors.
CONFIDENCE = 6.0


@cache
def _rotations(size: int, bits: int) -> np.ndarray:
    """Enough random rotations side by side to give so many coordinates."""
    rng = np.random.Generator(np.random.PCG64(size))
    turns = [np.linalg.qr(rng.standard_normal((size, size)))[0] for _ in range(-(-bits // size))]
    return np.concatenate(turns, axis=1)


def _unit(column: pa.Array) -> np.ndarray:
    """The vectors of a column, which all have the same length, scaled to length 1."""
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _by_length(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Batches in which all vectors of the column have the same length."""
    for batch in batches:
        lengths = np.array([len(v) for v in batch.column(column)], dtype=np.int64)
        for length in np.unique(lengths):
            yield batch.filter(pa.array(lengths == length))


def vector_links(vectors: DataFrame, similar: float, scratch: Scratch) -> DataFrame:
    """Pairs (a, b), a < b, of equal label whose cosine is at least `similar`.

    vectors has id, label and embedding, without nulls, and is a written table. Tables have enough
    bits that unrelated vectors rarely meet, so the work follows the number of similar pairs."""
    total = max(vectors.count(), 2)
    width = min(62, max(10, math.ceil(math.log2(total))))
    agree = (1 - math.acos(similar) / math.pi) ** width
    tables = math.ceil(math.log(MISSED) / math.log1p(-agree))
    bits = width * tables
    places = np.int64(1) << np.arange(width, dtype=np.int64)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _by_length(batches, "embedding"):
            turned = _unit(batch.column("embedding"))
            turned = turned @ _rotations(turned.shape[1], bits)
            signs = turned > 0
            keys = signs[:, :bits].reshape(-1, tables, width) @ places
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    batch.column("label"),
                    pa.array(list(keys), pa.list_(pa.int64())),
                    pa.array([row.tobytes() for row in np.packbits(signs, axis=1)], pa.binary()),
                    pa.array(np.abs(turned).sum(axis=1)),
                ],
                ["id", "label", "keys", "code", "correction"],
            )

    def may_link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _by_length(batches, "embedding"):
            vectors = _unit(batch.column("embedding"))
            turned = vectors @ _rotations(vectors.shape[1], bits)
            size = turned.shape[1]
            code = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(len(turned), -1)
            signs = 2.0 * np.unpackbits(code, axis=1, count=size) - 1
            correction = batch.column("correction").to_numpy()
            estimate = (turned * signs).sum(axis=1) / correction
            # The code's own cosine with its vector; the rest of the code is noise to the estimate.
            own = correction / math.sqrt(size * (size // vectors.shape[1]))
            error = np.sqrt(np.clip(1 - own**2, 0, None) / own**2 / max(size - 1, 1))
            keep = pa.array(estimate + CONFIDENCE * error >= similar)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), batch.column("embedding")], ["a", "b", "x"]).filter(keep)

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _by_length(batches, "x"):
            cosine = (_unit(batch.column("x")) * _unit(batch.column("y"))).sum(axis=1)
            yield batch.select(["a", "b"]).filter(pa.array(cosine >= similar))

    kind = vectors.schema["label"].dataType.simpleString()
    coded = scratch.keep(
        vectors.mapInArrow(encode, f"id long, label {kind}, keys array<long>, code binary, correction double")
    )
    length = vectors.select("id", F.size("embedding").alias("length"))
    met = coded.join(length, "id").select("id", "label", "length", F.posexplode("keys").alias("table", "key"))
    other = met.withColumnRenamed("id", "b")
    pairs = met.withColumnRenamed("id", "a").join(other, ["label", "length", "table", "key"]).where("a < b")
    pairs = pairs.select("a", "b").distinct()
    possible = (
        pairs.join(vectors.select(F.col("id").alias("a"), "embedding"), "a")
        .join(coded.select(F.col("id").alias("b"), "code", "correction"), "b")
        .mapInArrow(may_link, f"a long, b long, x {vectors.schema['embedding'].dataType.simpleString()}")
    )
    return possible.join(vectors.select(F.col("id").alias("b"), F.col("embedding").alias("y")), "b").mapInArrow(
        exact, "a long, b long"
    )


def vector_duplicates(
    embeddings: DataFrame,
    similar: float = 0.98,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Group the vectors of each label by links between those with a cosine of at least `similar`.

    Returns per vector: its id under id_column, n_links (other vectors linked directly),
    component_id (the smallest id reachable over links, itself included) and kept (whether it is
    that vector).

    Vectors link with nothing if they or their labels are null, if they are empty, all zeros or
    hold a null or non-finite number, or if the other has another length. Equal vectors are one
    class and compared once, so many copies of a vector are no work. Rows that repeat an id count
    as vectors of their own in n_links. Rows without an id are left out, and an empty table gives
    an empty result."""
    scratch = Scratch(embeddings.sparkSession, "vector_duplicates")
    rows = embeddings.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("embedding")
    ).where("id is not null")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    classes = scratch.keep(
        rows.where(usable).groupBy("label", "embedding").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    )
    firsts = classes.select(F.col("first").alias("id"), "label", "embedding")
    links = scratch.keep(vector_links(firsts, similar, scratch))
    ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    linked = (
        ends.join(classes.select(F.col("first").alias("b"), "copies"), "b")
        .groupBy(F.col("a").alias("first"))
        .agg(F.sum("copies").alias("others"))
    )
    groups = (
        classes.join(linked, "first", "left")
        .join(components(links, scratch).withColumnRenamed("node", "first"), "first", "left")
        .select(
            "label",
            "embedding",
            (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
            F.coalesce("component", "first").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "id")
    return rows.join(groups, ["label", "embedding"], "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )
