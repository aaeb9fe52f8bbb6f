"""Passages that recur across documents, by MinHash banding of paragraphs.

Texts rarely break at the same places around a shared passage, so paragraphs are cut by content: a
paragraph begins at each word whose hash is the smallest among its neighbours. Two documents that
share some fifty words then share whole paragraphs, wherever the passage stands in them.

Equal paragraphs are one. Others meet in bands of one MinHash coordinate each, the setting with the
highest recall; unrelated texts hardly share five words in a row, so few meet in vain. Colliding
paragraphs are compared with the first of their band by exact Jaccard similarity, those that differ
at their ends only are linked by the core they share, and links make components. The paragraphs of a band that are still apart from its largest component are then compared
with every other component there, so no link of a band is lost. Every occurrence of a component but
the first is marked for removal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwise.llm.components import components
from tripwise.llm.scratch import Scratch
from tripwise.llm.words import SHINGLE_WORDS, mix64, runs, word_hashes

#: Words on either side among which a paragraph's first word has the smallest hash.
NEIGHBOURHOOD = 5
#: Bands of one coordinate each: a pair at the threshold meets with a probability of 98%.
BANDS = 3
#: Percentage of shared shingles at which two paragraphs are the same.
SIMILAR = 75
#: Words that neighbouring repeated paragraphs have together at least, to count. A shared
#: passage of fifty words has about this many in paragraphs that lie wholly inside it.
PASSAGE_WORDS = 28
#: Shingles at the ends in which versions of a paragraph differ, at most, to be linked by what they share.
TRIMMED = 4
#: Columns of parity bits. Sets of which few shingles differ may agree in one by chance, but hardly in all.
_PARITIES = [f"parities{k}" for k in range(4)]
#: Tasks among which the paragraphs of a crowded band are divided.
_PARTS = 16


def paragraph_starts(words: np.ndarray) -> np.ndarray:
    """The word positions at which paragraphs begin; the first word always does."""
    if not len(words):
        return np.empty(0, dtype=np.int64)
    # A word and the one after it are hashed together, as frequent words alone recur too often.
    pairs = mix64(words + np.roll(words, -1) * np.uint64(3))
    padded = np.pad(pairs, NEIGHBOURHOOD, constant_values=np.iinfo(np.uint64).max)
    least = np.lib.stride_tricks.sliding_window_view(padded, 2 * NEIGHBOURHOOD + 1).min(axis=1)
    first = pairs == least
    first[0] = True
    # Of equal neighbours, such as a word repeated many times, only the first begins a paragraph.
    first[1:] &= pairs[1:] != pairs[:-1]
    return np.flatnonzero(first)


def _sign(text: str | None) -> np.ndarray:
    """One column per paragraph: start, words, a hash of its words, and its MinHash coordinates."""
    words = word_hashes(text)
    starts = paragraph_starts(words)
    sizes = np.diff(np.r_[starts, len(words)])
    starts, sizes = starts[sizes >= SHINGLE_WORDS], sizes[sizes >= SHINGLE_WORDS]
    if not len(starts):
        return np.empty((3 + BANDS, 0), dtype=np.int64)
    # A paragraph's shingles are the runs of words that lie inside it.
    counts = sizes - SHINGLE_WORDS + 1
    begins = np.r_[0, np.cumsum(counts)[:-1]]
    places = np.arange(counts.sum()) - np.repeat(begins, counts)
    hashes = runs(words)[np.repeat(starts, counts) + places]
    content = np.add.reduceat(mix64(hashes + places.astype(np.uint64)), begins)
    # Each band has a multiple of its own, so that coordinates of different bands never meet.
    mins = [np.minimum.reduceat(mix64(hashes + np.uint64(k)), begins) * np.uint64(2 * k + 1) for k in range(BANDS)]
    return np.stack([starts, sizes, content.view(np.int64), *(m.view(np.int64) for m in mins)])


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_sign(text.as_py()) for text in batch.column(1)]
        rows = np.repeat(np.arange(len(found)), [f.shape[1] for f in found])
        start, words, *hashes = np.concatenate(found, axis=1)
        columns = [pa.array(start.astype(np.int32)), pa.array(words.astype(np.int32)), *map(pa.array, hashes)]
        names = ["id", "start", "words", "content", *(f"band{k}" for k in range(BANDS))]
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *columns], names)


def _distinct(hashes: np.ndarray) -> np.ndarray:
    """The distinct values in order of their first occurrence."""
    found = dict.fromkeys(hashes.tolist())
    return hashes if len(found) == len(hashes) else np.array(list(found), dtype=np.uint64)


def _parities(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, whether an odd number of its hashes falls on each of 64 places, dealt out anew for
    each column of parities."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    shifts = np.arange(0, 64, 64 // len(_PARITIES), dtype=np.uint64)
    places = (mix64(np.concatenate([*sets, np.zeros(1, dtype=np.uint64)]))[:, None] >> shifts) % np.uint64(64)
    odd = np.bitwise_xor.reduceat(np.uint64(1) << places, np.r_[0, np.cumsum(sizes)])[:-1]
    return np.where(sizes[:, None] > 0, odd, np.uint64(0)).view(np.int64)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct shingles, in order, of the paragraphs that begin at `starts` in each row's text, and
    their parities."""
    for batch in batches:
        sets, parities = [], []
        for text, wanted in zip(batch.column("text"), batch.column("starts").to_pylist()):
            words = word_hashes(text.as_py())
            starts = paragraph_starts(words)
            ends = dict(zip(starts.tolist(), [*starts[1:].tolist(), len(words)]))
            found = [_distinct(runs(words[at : ends.get(at, at)])) for at in wanted]
            sets.append([f.tobytes() for f in found])
            parities.append(_parities(found))
        columns = [pa.array([p[:, k] for p in parities], pa.list_(pa.int64())) for k in range(len(_PARITIES))]
        columns = [batch.column("contents"), pa.array(sets, pa.list_(pa.binary())), *columns]
        yield pa.RecordBatch.from_arrays(columns, ["contents", "sets", *_PARITIES])


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
            x, y = (np.frombuffer(v, dtype=np.uint64) for v in (x, y))
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(both > 0 and 100 * both >= SIMILAR * (len(x) + len(y) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _verify(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs with a Jaccard similarity of SIMILAR percent."""
    return (
        pairs.join(sets.select(F.col("contents").alias("a"), F.col("sets").alias("x")), "a")
        .join(sets.select(F.col("contents").alias("b"), F.col("sets").alias("y")), "b")
        .mapInArrow(_verified, "a long, b long")
    )


def _cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each paragraph of a band, what is left of its n shingles without the first i and the last j, for
    each i and j that a similar paragraph can differ in, up to TRIMMED together: a hash and how many those are."""
    for batch in batches:
        sets = batch.column("sets").to_pylist()
        n = np.array([len(x) // 8 for x in sets], dtype=np.int64)
        ends = np.cumsum(n)
        before = np.r_[np.uint64(0), np.bitwise_xor.accumulate(mix64(np.frombuffer(b"".join(sets), dtype=np.uint64)))]
        most = np.where(n > 0, np.minimum(TRIMMED, n * (100 - SIMILAR) // 100), -1)
        for i in range(TRIMMED + 1):
            for j in range(TRIMMED + 1 - i):
                rows = np.flatnonzero(most >= i + j)
                cores = before[ends[rows] - j] ^ before[ends[rows] - n[rows] + i]
                same = [batch.column(c).take(pa.array(rows)) for c in ("band", "content")]
                columns = [pa.array(cores.view(np.int64)), pa.array(n[rows] - i - j), pa.array(n[rows])]
                yield pa.RecordBatch.from_arrays([*same, *columns], ["band", "content", "core", "shared", "n"])


def _same_core(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between similar paragraphs of a band that differ at their ends only.

    Of the paragraphs with a core in common, the one with the fewest shingles is similar to each that is
    similar to any, so that many versions of a passage take no more links than there are versions."""
    own = members.join(sets.select(F.col("contents").alias("content"), "sets"), "content").select("band", "content", "sets")
    rows = own.mapInArrow(_cores, "band long, content long, core long, shared long, n long")
    key = ["band", "core", "shared"]
    least = rows.groupBy(*key).agg(F.min(F.struct("n", "content")).alias("least"), F.count("*").alias("rows")).where("rows > 1")
    alike = 100 * F.col("shared") >= SIMILAR * (F.col("n") + F.col("least.n") - F.col("shared"))
    linked = rows.join(least, key).where(alike & (F.col("content") != F.col("least.content")))
    return linked.select(F.col("least.content").alias("a"), F.col("content").alias("b")).distinct()


def _crowded(met: DataFrame) -> DataFrame:
    """The paragraphs (band, content) of bands in which more than two meet."""
    crowded = met.groupBy("band").agg(F.count("*").alias("others")).where("others > 1").select("band")
    members = met.join(crowded, "band", "left_semi")
    return members.select("band", F.col("b").alias("content")).unionByName(
        members.groupBy("band").agg(F.min("a").alias("content"))
    )


def _still_apart(met: DataFrame, joined: DataFrame, sets: DataFrame, scratch: Scratch) -> DataFrame:
    """Pairs (a, b) of a band that are in different components and may be similar.

    One of the two is always outside the band's largest component, so the many versions of a passage
    are not compared with each other again."""
    members = _crowded(met)
    component = F.coalesce("component", "content").alias("component")
    rows = scratch.keep(
        members.join(joined.withColumnRenamed("node", "content"), "content", "left").select("band", "content", component)
    )
    largest = (
        rows.groupBy("band", "component")
        .agg(F.count("*").alias("members"))
        .groupBy("band")
        .agg(F.max_by("component", F.struct("members", "component")).alias("largest"), F.count("*").alias("apart"))
        .where("apart > 1")
        .drop("apart")
    )
    parities = [c for c in sets.columns if c.startswith("parities")]
    sketches = sets.select(
        F.col("contents").alias("content"),
        (F.length("sets") / 8).cast("int").alias("n"),
        *parities,
    )
    split = scratch.keep(rows.join(largest, "band").join(sketches, "content"))
    others = split.drop("largest").withColumn("part", F.pmod(F.xxhash64("content"), F.lit(_PARTS)))
    strays = split.where("component <> largest").select(
        *(F.col(c).alias(f"{c}_") for c in split.columns), F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))).alias("part_")
    )
    meet = (
        (F.col("band") == F.col("band_"))
        & (F.col("part") == F.col("part_"))
        & (F.col("component") != F.col("component_"))
        # Two strays meet twice, and once is enough.
        & ((F.col("component") == F.col("largest_")) | (F.col("content") < F.col("content_")))
        & (100 * F.least("n", "n_") >= SIMILAR * F.greatest("n", "n_"))
    )
    for parity in parities:
        # Of n + n_ shingles, similar sets have at most this share on one side only, and sets differ
        # in at least as many shingles as in parity bits.
        differ = F.bit_count(F.col(parity).bitwiseXOR(F.col(f"{parity}_")))
        meet &= (100 + SIMILAR) * differ <= (100 - SIMILAR) * (F.col("n") + F.col("n_"))
    return others.join(strays, meet).select(F.col("content").alias("a"), F.col("content_").alias("b")).distinct()


def _similar_contents(paragraphs: DataFrame, texts: DataFrame, scratch: Scratch) -> DataFrame:
    """The components (node, component) of contents that links of SIMILAR percent make."""
    met = None
    for k in range(BANDS):  # one band at a time, so that the shuffle files of one are on the disks at once
        band = paragraphs.select("content", F.col(f"band{k}").alias("band"))
        several = band.groupBy("band").agg(F.min("content").alias("a"), F.max("content").alias("last")).where("a <> last")
        found = scratch.keep(
            band.join(several.select("band", "a"), "band")
            .where("content <> a")
            .select("band", "a", F.col("content").alias("b"))
            .distinct()
        )
        met = found if met is None else met.unionByName(found)
        scratch.tidy()
    pairs = met.select("a", "b").distinct()
    # One occurrence of each content is read again for its words.
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("content")).distinct()
    sample = paragraphs.join(wanted, "content", "left_semi").groupBy("content").agg(F.min(F.struct("id", "start")).alias("at"))
    by_text = sample.groupBy(F.col("at.id").alias("id")).agg(F.collect_list(F.struct("content", "at.start")).alias("found"))
    by_text = by_text.select("id", F.col("found.content").alias("contents"), F.col("found.start").alias("starts"))
    read = texts.join(by_text.hint("merge"), "id").select("text", "contents", "starts")
    parities = ", ".join(f"{p} array<long>" for p in _PARITIES)
    sets = read.mapInArrow(_sets, f"contents array<long>, sets array<binary>, {parities}")
    sets = scratch.keep(sets.select(F.inline(F.arrays_zip(*sets.columns))).dropDuplicates(["contents"]))
    scratch.tidy()
    joined = components(_verify(pairs, sets).unionByName(_same_core(_crowded(met), sets)), scratch)
    apart = scratch.keep(_still_apart(met, joined, sets, scratch))
    return components(_verify(apart, sets).unionByName(joined.toDF("a", "b")), scratch)


def repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Returns per document with repeated passages: its id under id_column; passages, an array of
    start and end (word positions, end exclusive), words, and first (whether it occurs here first, in
    order of ids, and so stays). Removing all others leaves one occurrence of every paragraph.

    Null, empty and short texts have no passages, and nor has text that recurs within one document
    only. Rows that repeat an id are the same document; rows without an id are left out."""
    scratch = Scratch(documents.sparkSession, "repeated_passages")
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null")
    kind = texts.schema["id"].dataType.simpleString()
    columns = ", ".join(f"band{k} long" for k in range(BANDS))
    paragraphs = scratch.keep(texts.mapInArrow(_signed, f"id {kind}, start int, words int, content long, {columns}"))
    clusters = _similar_contents(paragraphs, texts, scratch).withColumnRenamed("node", "content")
    scratch.tidy()
    # Most contents occur once, so the repeated ones are found first, and paragraphs are shuffled only to meet these.
    # The smallest content of a component isn't among its nodes.
    smallest = clusters.select(F.col("component").alias("content"), "component").distinct()
    clusters = clusters.unionByName(smallest)
    contents = paragraphs.groupBy("content").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    contents = scratch.keep(contents.join(clusters, "content", "left").where("component is not null or first <> last"))
    contents = contents.withColumn("cluster", F.coalesce("component", "content"))
    scratch.tidy()
    clusters = contents.groupBy("cluster").agg(F.min("first").alias("first"), F.max("last").alias("last")).where("first <> last")
    repeated = contents.select("content", "cluster").join(clusters, "cluster").select("content", "first")
    found = paragraphs.select("id", "start", "words", "content").join(repeated, "content").groupBy("id", "start").agg(
        F.max("words").alias("words"), F.min(F.col("first") == F.col("id")).alias("first")
    )
    # Repeated paragraphs that follow each other make one stretch. It is divided where paragraphs that
    # occur here first and ones that don't meet, so that the first occurrence of each stays.
    in_order = Window.partitionBy("id").orderBy("start")
    apart = F.coalesce(F.lag(F.col("start") + F.col("words")).over(in_order) != F.col("start"), F.lit(True))
    turns = apart | (F.lag("first").over(in_order) != F.col("first"))
    passages = (
        found.withColumns({"apart": apart.cast("int"), "turns": turns.cast("int")})
        .withColumns({"stretch": F.sum("apart").over(in_order), "passage": F.sum("turns").over(in_order)})
        .groupBy("id", "stretch", "passage")
        .agg(F.min("start").alias("start"), F.sum("words").alias("words"), F.min("first").alias("first"))
        .withColumn("together", F.sum("words").over(Window.partitionBy("id", "stretch")))
        .where(F.col("together") >= PASSAGE_WORDS)
    )
    passage = F.struct("start", (F.col("start") + F.col("words")).alias("end"), "words", "first")
    return passages.groupBy(F.col("id").alias(id_column)).agg(F.sort_array(F.collect_list(passage)).alias("passages"))
