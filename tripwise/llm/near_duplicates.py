"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard verification.

Two fixed permutations of the 32-bit numbers give every coordinate of a signature: the first
spreads the shingle hashes, the second is shifted by one place for each coordinate (Li and Li,
"C-MinHash", 2022). Documents that agree on all coordinates of a band are candidates; their full
shingle sets decide.

Large groups never meet as all pairs. Documents with the same shingle set form one class and only
its smallest document goes on. Within a bucket, a document is first compared with the bucket's first
document and with its neighbours in an order that puts similar signatures together. That links nearly
all of a large group. The documents of a bucket that are still apart from its largest component are
then compared with every other component there, so no link of a bucket is lost. Both steps divide a
very common bucket among tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.llm.components import components
from tripwise.llm.scratch import Scratch
from tripwise.llm.words import mix64, shingles

#: A pair at the threshold shares at least one of the bands with a probability of 1 - 5e-6.
BANDS = 45
ROWS = 5
#: Percentage of shared shingles at which two documents are linked.
SIMILAR = 75
#: Neighbours in a bucket's order that a document is compared with.
NEIGHBOURS = 3
#: Of the lowest bits of two signatures' coordinates, how many may differ. A pair at the threshold
#: differs in an eighth of them on average, and in more than this many with a probability of 5e-6.
DIFFERENT_BITS = 53
#: Parity bits of a shingle set. Two sets differ in at least as many shingles as in parity bits, so a
#: pair that differs in too many bits can't be similar. This tells most sets of up to 1,500 shingles.
PARITY_BITS = 1024
#: Tasks among which the documents of a crowded bucket are divided.
_PARTS = 16


def _mix32(x: np.ndarray) -> np.ndarray:
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    x ^= x >> np.uint32(16)
    return x


def signature(hashes: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """The circulant MinHash signature of a set of well-spread 64-bit hashes."""
    spread = (hashes >> np.uint64(32)).astype(np.uint32)
    shift = np.arange(size, dtype=np.uint32)[:, None]
    least = np.full(size, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(spread), 2048):
        np.minimum(least, _mix32(spread[None, at : at + 2048] + shift).min(axis=1), out=least)
    return least


def low_bits(coordinates: np.ndarray) -> np.ndarray:
    """The lowest bit of each coordinate, as 64-bit numbers."""
    packed = np.packbits((coordinates & 1).astype(np.uint8))
    return np.pad(packed, (0, -len(packed) % 8)).view(np.int64)


def parity(hashes: np.ndarray) -> np.ndarray:
    """Whether an odd number of hashes falls on each of PARITY_BITS places, as 64-bit numbers."""
    return low_bits(np.bincount((hashes % PARITY_BITS).astype(np.int64), minlength=PARITY_BITS))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, digests, signatures, bits = [], [], [], []
        for text in batch.column(1):
            found = shingles(text.as_py())
            counts.append(len(found))
            if len(found):
                digests.append(
                    np.array([np.add.reduce(mix64(found)), np.bitwise_xor.reduce(found), len(found)], "<u8").tobytes()
                )
                coordinates = signature(found)
                signatures.append(coordinates.tobytes())
                bits.append(low_bits(coordinates))
            else:
                digests.append(None)
                signatures.append(None)
                bits.append(None)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(counts, pa.int64()),
                pa.array(digests, pa.binary()),
                pa.array(signatures, pa.binary()),
                pa.array(bits, pa.list_(pa.int64())),
            ],
            ["id", "n_shingles", "digest", "signature", "bits"],
        )


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and band: the bucket, and the next two coordinates to sort by."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            mins = np.frombuffer(b"".join(part.column(2).to_pylist()), dtype=np.uint32)
            mins = mins.reshape(-1, BANDS, ROWS).astype(np.uint64)
            key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), mins.shape[:2])
            for k in range(ROWS):
                key = mix64(key + mins[:, :, k])
            after = np.roll(mins, -1, axis=1)
            near = (after[:, :, 0] << np.uint64(32)) | after[:, :, 1]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(key.ravel().view(np.int64)),
                    pa.array(near.ravel().view(np.int64)),
                    pa.array(np.repeat(part.column(0).to_numpy(), BANDS)),
                    pa.array(np.repeat(part.column(1).to_numpy(), BANDS)),
                ],
                ["bucket", "near", "id", "n"],
            )


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs from rows sorted by bucket: with the bucket's first row, and with the rows just before.

    Sets whose sizes differ too much to be similar are left out."""
    first = last = None
    for batch in batches:
        bucket, ids, n = (batch.column(c).to_numpy() for c in (0, 2, 3))
        if last is not None:
            bucket, ids, n = (np.concatenate(x) for x in zip(first, last, (bucket, ids, n)))
        rows = np.arange(len(bucket))
        begins = np.r_[True, bucket[1:] != bucket[:-1]]
        leader = np.maximum.accumulate(np.where(begins, rows, 0))
        left, right = [leader], [rows]
        for k in range(1, NEIGHBOURS + 1):
            left.append(rows[:-k])
            right.append(rows[k:])
        left, right = np.concatenate(left), np.concatenate(right)
        fits = (bucket[left] == bucket[right]) & (ids[left] != ids[right])
        left, right = left[fits], right[fits]
        fits = 100 * np.minimum(n[left], n[right]) >= SIMILAR * np.maximum(n[left], n[right])
        a, b = ids[left[fits]], ids[right[fits]]
        pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
        if len(rows):
            at = leader[-1]
            first = tuple(x[at : at + 1] for x in (bucket, ids, n))
            last = tuple(x[max(at + 1, len(rows) - NEIGHBOURS) :] for x in (bucket, ids, n))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [shingles(text.as_py()) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array([f.tobytes() for f in found], pa.binary()),
                pa.array([parity(f) for f in found], pa.list_(pa.int64())),
            ],
            ["id", "members", "parity"],
        )


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("x"), batch.column("y")):
            x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * both >= SIMILAR * (len(x) + len(y) - both))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _verify(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose whole shingle sets are similar."""
    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("members").alias("x")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("members").alias("y")), "b")
        .mapInArrow(_verified, "a long, b long")
    )


def _different(bits: str, count: int) -> Column:
    """In how many of `count` bits the arrays `bits` and `bits_` differ."""
    return sum((F.bit_count(F.col(bits)[k].bitwiseXOR(F.col(f"{bits}_")[k])) for k in range(-(-count // 64))), F.lit(0))


def _still_apart(crowded: DataFrame, joined: DataFrame, sketches: DataFrame, scratch: Scratch) -> DataFrame:
    """Pairs (a, b) of a crowded bucket that are in different components and may be similar.

    One of the two is always outside the bucket's largest component, so the members of a large
    group are not compared with each other again."""
    component = F.coalesce("component", "id").alias("component")
    rows = scratch.keep(
        crowded.join(joined.withColumnRenamed("node", "id"), "id", "left").select("bucket", "id", "n", component)
    )
    largest = (
        rows.groupBy("bucket", "component")
        .agg(F.count("*").alias("members"))
        .groupBy("bucket")
        .agg(F.max_by("component", F.struct("members", "component")).alias("largest"), F.count("*").alias("apart"))
        .where("apart > 1")
        .drop("apart")
    )
    split = scratch.keep(rows.join(largest, "bucket").join(sketches, "id"))
    others = split.drop("largest").withColumn("part", F.pmod(F.xxhash64("id"), F.lit(_PARTS)))
    strays = split.where("component <> largest").select(
        *(F.col(c).alias(f"{c}_") for c in split.columns), F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))).alias("part_")
    )
    meet = (
        (F.col("bucket") == F.col("bucket_"))
        & (F.col("part") == F.col("part_"))
        & (F.col("component") != F.col("component_"))
        & (100 * F.least("n", "n_") >= SIMILAR * F.greatest("n", "n_"))
        & (_different("bits", BANDS * ROWS) <= DIFFERENT_BITS)
        # Of n + n_ shingles, similar sets have at most this share on one side only.
        & ((100 + SIMILAR) * _different("parity", PARITY_BITS) <= (100 - SIMILAR) * (F.col("n") + F.col("n_")))
    )
    return others.join(strays, meet).select(F.least("id", "id_").alias("a"), F.greatest("id", "id_").alias("b")).distinct()


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose sets of five-word shingles share 75% or more.

    Returns one row per document: its id under id_column, n_shingles, component_id (the smallest id
    it reaches over links, itself included) and kept (whether it is that document).

    Null, empty and blank texts have no shingles and link with nothing. Rows that repeat an id are
    the same document and get the same answer. Rows without an id are left out, since nothing can
    refer to them. An empty table gives an empty result.
    """
    scratch = Scratch(documents.sparkSession, "near_duplicates")
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where(
        "id is not null"
    )
    signed = scratch.keep(
        texts.mapInArrow(_sign, "id long, n_shingles long, digest binary, signature binary, bits array<long>")
    )
    classes = scratch.keep(signed.where("digest is not null").groupBy("digest").agg(F.min("id").alias("first")))
    firsts = signed.join(classes.select(F.col("first").alias("id")), "id", "left_semi")
    buckets = scratch.keep(
        firsts.select("id", "n_shingles", "signature").mapInArrow(_buckets, "bucket long, near long, id long, n long")
    )
    pairs = scratch.keep(
        buckets.repartitionByRange("bucket", "near", "id")
        .sortWithinPartitions("bucket", "near", "id")
        .mapInArrow(_candidates, "a long, b long")
        .distinct()
    )
    # In smaller buckets, the first document and the neighbours are all there are.
    large = buckets.groupBy("bucket").agg(F.count("*").alias("members")).where(F.col("members") > NEIGHBOURS + 2)
    crowded = scratch.keep(buckets.join(large, "bucket", "left_semi").select("bucket", "id", "n"))
    scratch.drop(buckets)
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).unionByName(crowded.select("id")).distinct()
    # These ids grow with the corpus, so they are never broadcast.
    compared = texts.join(ends.hint("merge"), "id", "left_semi").dropDuplicates(["id"])
    sets = scratch.keep(compared.mapInArrow(_sets, "id long, members binary, parity array<long>"))
    joined = components(_verify(pairs, sets), scratch)
    sketches = signed.select("id", "bits").join(sets.select("id", "parity"), "id")
    apart = scratch.keep(_still_apart(crowded, joined, sketches, scratch))
    joined = components(_verify(apart, sets).unionByName(joined.toDF("a", "b")), scratch)
    scratch.drop(sets)
    groups = classes.join(joined, classes["first"] == joined["node"], "left").select(
        "digest", F.coalesce("component", "first").alias("component_id")
    )
    return (
        signed.select("id", "n_shingles", "digest")
        .join(groups, "digest", "left")
        .select(
            F.col("id").alias(id_column),
            "n_shingles",
            F.coalesce("component_id", "id").alias("component_id"),
            (F.coalesce("component_id", "id") == F.col("id")).alias("kept"),
        )
    )
