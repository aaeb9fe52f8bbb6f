"""Identical texts, found with counting quotient filters and confirmed byte by byte.

A text's fingerprint is 64 bits of its SHA-256. Every task turns the fingerprints it has seen into
a counting quotient filter: the high bits (the quotient) name a slot, the rest (the remainder) are
kept sorted in it with a count. Slots with the same quotient are merged by summing the counts of
equal remainders, which loses nothing, so a text that fills a third of the corpus is one entry per
task. Only texts whose fingerprint counts more than once are compared as a whole.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm.scratch import Scratch

#: High bits of a fingerprint that name its slot.
QUOTIENT_BITS = 12
_REMAINDER_BITS = np.uint64(64 - QUOTIENT_BITS)
_REMAINDER = (np.uint64(1) << _REMAINDER_BITS) - np.uint64(1)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [
            hashlib.sha256((text.as_py() or "").encode("utf-8", "surrogatepass").lower()).digest()
            for text in batch.column(1)
        ]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["id", "digest"])


def _counted(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct fingerprints in order, and the sum of each one's counts."""
    order = np.argsort(fingerprints, kind="stable")
    fingerprints, counts = fingerprints[order], counts[order]
    begins = np.flatnonzero(np.r_[True, fingerprints[1:] != fingerprints[:-1]])
    return fingerprints[begins], np.add.reduceat(counts, begins)


def _filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per filled slot of the task's filter: quotient, sorted remainders, their counts."""
    seen = [np.frombuffer(b"".join(d.as_py()[:8] for d in batch.column(0)), dtype=">u8") for batch in batches]
    fingerprints = np.concatenate(seen).astype(np.uint64) if seen else np.empty(0, np.uint64)
    if not len(fingerprints):
        return
    fingerprints, counts = _counted(fingerprints, np.ones(len(fingerprints), np.int64))
    quotients = (fingerprints >> _REMAINDER_BITS).astype(np.int32)
    begins = np.flatnonzero(np.r_[True, quotients[1:] != quotients[:-1]])
    ends = np.r_[begins[1:], len(quotients)]
    remainders = fingerprints & _REMAINDER
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(quotients[begins]),
            pa.array([remainders[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary()),
            pa.array([counts[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary()),
        ],
        ["quotient", "remainders", "counts"],
    )


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the slots that a task holds; the fingerprints that count more than once."""
    fingerprints, counts = [], []
    for batch in batches:
        for quotient, remainders, count in zip(*(c.to_pylist() for c in batch.columns)):
            high = np.uint64(quotient) << _REMAINDER_BITS
            fingerprints.append(np.frombuffer(remainders, np.uint64) | high)
            counts.append(np.frombuffer(count, np.int64))
    if fingerprints:
        merged, total = _counted(np.concatenate(fingerprints), np.concatenate(counts))
        yield pa.RecordBatch.from_arrays([pa.array(merged[total > 1].view(np.int64))], ["fingerprint"])


def exact_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose texts are identical after lower-casing A-Z; the largest id stays.

    Returns one row per document: its id under id_column, keep_id (the document of its group that
    stays), group_size, kept and text_sha256 (of the lower-cased text in UTF-8).

    A null text counts as empty. Rows that repeat an id count each towards group_size and share
    one answer. A row without an id stays only as itself: its keep_id is the group's largest id,
    and kept is false, or null if the group has no id at all. An empty table gives an empty result.
    """
    scratch = Scratch(documents.sparkSession, "exact_duplicates")
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    digests = scratch.keep(texts.mapInArrow(_digests, "id long, digest binary"))
    repeated = (
        digests.select("digest")
        .mapInArrow(_filters, "quotient int, remainders binary, counts binary")
        .repartition("quotient")
        .mapInArrow(_repeated, "fingerprint long")
    )
    fingerprint = F.conv(F.hex(F.substring("digest", 1, 8)), 16, -10).cast("long")
    suspects = scratch.keep(
        digests.withColumn("fingerprint", fingerprint).join(repeated, "fingerprint", "left_semi").select("id").distinct()
    )
    lowered = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    groups = scratch.keep(
        texts.join(suspects, texts["id"].eqNullSafe(suspects["id"]), "left_semi")
        .groupBy(lowered.alias("text"))
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        .select(F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "group_size")
    )
    keep_id = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return digests.join(groups, "digest", "left").select(
        F.col("id").alias(id_column),
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.when(F.col("id").isNull() & keep_id.isNotNull(), False).otherwise(F.col("id") == keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
