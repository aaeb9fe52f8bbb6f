"""Credentials in texts, with how widely each value is spread over owners and repositories.

Three patterns find what is written like a credential. The hash of every value, and of every other
long mixed token, is counted over the whole corpus by distinct owners and repositories. A value that
many owners have is a copied example; one that stays with few looks live. That also finds
credentials that no pattern names: mixed tokens that stay with few owners are reported as `token`.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm.scratch import Scratch

KINDS = ("assign", "access", "hex")
LEARNED = "token"
#: Owners from which on a value counts as a widely copied example.
EXAMPLE_OWNERS = 3

_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_MIXED = re.compile(r"(?<![A-Za-z0-9+/_=.@-])[A-Za-z0-9+/_=-]{20,}(?![A-Za-z0-9+/_=@-])")
#: Bits per character from which a token looks random, and changes between digits and letters.
_BITS, _CHANGES = 3.2, 4

_SPANS = "array<struct<kind:string,start:bigint,end:bigint,value:bigint>>"


def _looks_random(token: str) -> bool:
    counts = np.unique(np.frombuffer(token.encode(), np.uint8), return_counts=True)[1] / len(token)
    digits = [c.isdigit() for c in token if c.isalnum()]
    return -(counts * np.log2(counts)).sum() >= _BITS and sum(a != b for a, b in zip(digits, digits[1:])) >= _CHANGES


def _value(text: str) -> int:
    return int.from_bytes(hashlib.sha256(text.encode()).digest()[:8], "little", signed=True)


def credentials(text: str | None) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, hash of the value) of what looks like a credential, by kind and start."""
    found = []
    text = text or ""
    lowered = text.lower()
    if any(word in lowered for word in _KEYWORDS):
        found += [("assign", *m.span(), _value(m[2])) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span(), _value(m[0])) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", *m.span(), _value(m[0])) for m in _HEX.finditer(text)]
    # Both lists run from left to right, so one pass tells the tokens that no pattern has found.
    taken = sorted((start, end) for _, start, end, _ in found)
    at = 0
    for m in _MIXED.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if (at == len(taken) or taken[at][0] >= m.end()) and _looks_random(m[0]):
            found.append((LEARNED, *m.span(), _value(m[0])))
    return found


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.int64())]))
    for batch in batches:
        spans = [[dict(zip(("kind", "start", "end", "value"), s)) for s in credentials(t.as_py())] for t in batch.column("text")]
        columns = [batch.column(c) for c in ("id", "owner", "repository")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(spans, kind)], ["id", "owner", "repository", "spans"])


def find_secrets(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    owner_column: str = "source",
    repository_column: str = "doc_id",
) -> DataFrame:
    """Returns per document its id under id_column; spans: kind, start and end of each find, with the
    owners and repositories that have its value; n_example and n_live, the finds whose value belongs
    to EXAMPLE_OWNERS owners or more, and to fewer.

    Kinds are assign, access, hex and token. Where the corpus has no repositories, a document stands
    for one. A null text counts as empty. Null owners are one owner, and so are null repositories.
    Rows that repeat an id, or have none, are searched each on its own; an empty table gives an
    empty result."""
    scratch = Scratch(documents.sparkSession, "secrets")
    rows = documents.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.col(owner_column).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository_column).cast("string"), F.lit("")).alias("repository"),
        F.col(text_column).alias("text"),
    )
    kind = rows.schema["id"].dataType.simpleString()
    searched = rows.mapInArrow(_search, f"id {kind}, owner string, repository string, spans {_SPANS}")
    found = scratch.keep(searched.withColumn("row", F.monotonically_increasing_id()))
    finds = found.select("row", "owner", "repository", F.inline("spans"))
    # Counted in steps, so that a value which a third of the corpus holds is combined early on.
    spread = (
        finds.groupBy("value", "owner", "repository")
        .agg(F.count("*").alias("finds"))
        .groupBy("value", "owner")
        .agg(F.count("*").alias("repositories"))
        .groupBy("value")
        .agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    example = F.col("owners") >= EXAMPLE_OWNERS
    judged = (
        finds.drop("owner", "repository")
        .join(spread, "value")
        .where((F.col("kind") != LEARNED) | ~example)
        .groupBy("row")
        .agg(
            F.collect_list(F.struct("kind", "start", "end", "owners", "repositories")).alias("judged"),
            F.count_if(example).alias("n_example"),
            F.count_if(~example).alias("n_live"),
        )
    )
    none = F.expr("cast(array() as array<struct<kind:string,start:bigint,end:bigint,owners:bigint,repositories:bigint>>)")
    return found.drop("spans").join(judged, "row", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("judged", none).alias("spans"),
        F.coalesce("n_example", F.lit(0)).alias("n_example"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"),
    )
