"""Word sequences that repeat back to back within a text, by suffix and LCP arrays.

The suffixes of many texts are sorted at once, by doubling the number of words they are compared by.
Neighbours in that order with a common prefix of d words form LCP intervals. Where two suffixes of an
interval of depth d that continue differently lie d words apart, the text holds the prefix twice in a
row: a square that can't be shifted to the right. In each interval only the suffixes of the smaller
side are tried, by looking up where the suffix d words before or after them stands (Stoye and
Gusfield, "Simple and flexible detection of contiguous repeats", 2002). Shifting each square to the
left as far as it goes gives its run. No suffix tree is built.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm.words import mix64

#: Words of a shortest run.
SHORTEST = 12
#: Words of the texts that are sorted together; a longer text is sorted alone.
_TOGETHER = 1 << 19
#: Suffixes tried at a time.
_TRIED = 1 << 21

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The order of all suffixes, and for r = 0, 1, ... ranks that are equal just where the first
    2**r words are. The last word must be unique.

    A suffix that shares its first 2**r words with no other one has its place and isn't sorted again."""
    order = np.argsort(words, kind="stable")
    key = words[order]
    tied, step = np.arange(len(words)), 1
    rank = np.empty(len(words), dtype=np.int64)
    ranks = []
    while len(tied):
        new = np.append(True, key[1:] != key[:-1])
        rank[order[tied]] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        ranks.append(rank.astype(np.int32))
        tied = tied[~(new & np.append(new[1:], True))]
        suffix = order[tied]
        key = rank[suffix] * len(words) + rank[suffix + step]
        by_key = np.argsort(key, kind="stable")
        order[tied], key = suffix[by_key], key[by_key]
        step *= 2
    return order, ranks


def _common_prefix(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the suffixes a and b have in common, pair by pair."""
    length = np.zeros(len(a), dtype=np.int64)
    for r in reversed(range(len(ranks))):
        length += (ranks[r][a + length] == ranks[r][b + length]).astype(np.int64) << r
    return length


def _intervals(depths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place of the LCP array, the places where its interval begins and ends.

    An interval with several places of its own depth begins at the last such place before."""
    first, end, stack = [0] * len(depths), [len(depths)] * len(depths), []
    depth = depths.tolist()
    for place, now in enumerate(depth):
        while stack and depth[stack[-1]] > now:
            end[stack.pop()] = place
        if stack:
            first[place] = stack[-1]
        stack.append(place)
    return np.array(first), np.array(end)


def _squares(order: np.ndarray, ranks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length of every square that can't be shifted to the right."""
    depths = np.zeros(len(order), dtype=np.int64)
    near = np.flatnonzero(ranks[0][order[1:]] == ranks[0][order[:-1]]) + 1
    depths[near] = _common_prefix(ranks, order[near - 1], order[near])
    first, end = _intervals(depths)
    place = near
    left_smaller = place - first[place] <= end[place] - place
    small = np.where(left_smaller, first[place], place)
    size = np.where(left_smaller, place, end[place]) - small
    other = np.where(left_smaller, place, first[place])
    other_end = np.where(left_smaller, end[place], place)
    done = np.cumsum(size)
    starts, halves, at = [np.empty(0, np.int64)], [np.empty(0, np.int64)], 0
    while at < len(place):
        upto = max(at + 1, np.searchsorted(done, done[at] - size[at] + _TRIED, "right"))
        each = np.repeat(np.arange(at, upto), size[at:upto])
        suffix = order[small[each] + np.arange(len(each)) - (done - size - done[at] + size[at])[each]]
        depth = depths[place[each]]
        for partner in (suffix + depth, suffix - depth):
            stands = ranks[-1][np.maximum(partner, 0)]
            hit = (partner >= 0) & (stands >= other[each]) & (stands < other_end[each])
            starts.append(np.minimum(suffix, partner)[hit])
            halves.append(depth[hit])
        at = upto
    return np.concatenate(starts), np.concatenate(halves)


def word_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run of SHORTEST or more words, by start and period.

    words holds whole numbers and ends with a unique one. A run is a stretch of at least two periods
    that can't be extended without breaking its period."""
    order, ranks = _sorted_suffixes(words)
    start, period = _squares(order, ranks)
    end = start + 2 * period
    for r in reversed(range(len(ranks))):
        before = start - (1 << r)
        same = (before >= 0) & (ranks[r][np.maximum(before, 0)] == ranks[r][np.maximum(before, 0) + period])
        start = np.where(same, before, start)
    # Multiples of a period give the same stretch.
    keep = end - start >= SHORTEST
    start, end, period = start[keep], end[keep], period[keep]
    by_stretch = np.lexsort((period, end, start))
    start, end, period = start[by_stretch], end[by_stretch], period[by_stretch]
    new = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[: len(start)]
    start, end, period = start[new], end[new], period[new]
    by_period = np.lexsort((period, start))
    return start[by_period], (end - start)[by_period], period[by_period]


def _recur(words: np.ndarray) -> np.ndarray:
    """Places whose next SHORTEST / 2 words stand elsewhere too: any run has some."""
    width = SHORTEST // 2
    if len(words) < width:
        return np.empty(0, dtype=np.int64)
    mixed = mix64(words.astype(np.uint64))
    key = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for k in range(width):
        key = mix64(key + mixed[k : len(mixed) - width + 1 + k])
    order = np.argsort(key)
    same = key[order[1:]] == key[order[:-1]]
    return order[1:][same]


def _runs_of_texts(texts: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of each text, one row of start, length and period each."""
    none = np.empty((0, 3), dtype=np.int64)
    found, number = [none] * len(texts), 0
    parts = []
    for words in texts:
        # No two texts share a number, and a last one of its own ends each text.
        numbers = dict(zip(dict.fromkeys(words), count(number)))
        number += len(numbers) + 1
        parts.append(np.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), number - 1))
    ends = np.cumsum([len(p) for p in parts])
    chosen = np.unique(np.searchsorted(ends, _recur(np.concatenate(parts)), "right"))
    if len(chosen):
        start, length, period = word_runs(np.concatenate([parts[i] for i in chosen]))
        begins = np.cumsum([0, *(len(parts[i]) for i in chosen)])
        of = np.searchsorted(begins, start, "right") - 1
        rows = np.stack([start - begins[of], length, period], axis=1)
        for k, i in enumerate(chosen):
            found[i] = rows[np.searchsorted(of, k) : np.searchsorted(of, k, "right")]
    return found


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words without those that a run repeats after its first period."""
    if len(runs):
        change = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = compress(words, (np.cumsum(change)[:-1] == 0).tolist())
    return b" ".join(words)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def finds(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        runs = _runs_of_texts(texts)
        flat = np.concatenate([*runs, np.empty((0, 3), dtype=np.int64)])
        structs = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], fields=list(_RUNS.value_type))
        offsets = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
        texts = pa.array([_collapsed(w, r) for w, r in zip(texts, runs)], pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.ListArray.from_arrays(offsets, structs), texts], ["doc_id", "runs", "collapsed"]
        )

    for batch in batches:
        ids, texts, size = [], [], 0
        for id_, text in zip(batch.column("doc_id"), batch.column("text").cast(pa.binary())):
            words = (text.as_py() or b"").split()  # at the six ASCII white-space characters
            if texts and size + len(words) > _TOGETHER:
                yield finds(ids, texts)
                ids, texts, size = [], [], 0
            ids.append(id_.as_py())
            texts.append(words)
            size += len(words)
        if texts:
            yield finds(ids, texts)


def periodic_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find the runs of every text: stretches of words that repeat with a period q, have at least
    12 and 2 * q words, and that no neighbouring word extends.

    Returns one row per document: its id under id_column; runs, an array of start (word number),
    length and period (the smallest), by start and period; and collapsed, the text's words joined by
    one space, without those that a run contains after its first period.

    Words are separated by ASCII white space and compared exactly. A null, empty or blank text has
    no runs and collapses to an empty text. Rows with a null or repeated id are kept, each with its
    own result. An empty table gives an empty result. A text is handled whole by one task."""
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    found = rows.mapInArrow(_find, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return found.withColumnRenamed("doc_id", id_column)


def run_summary(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """What periodic_runs found, in one flat row per document.

    n_runs; start, length, period and exponent_milli (thousandths of a period that fit) of the
    longest run, ties to the smaller start and then period, null without runs; and checksums of the
    list of all runs and of the collapsed text, to compare versions of a corpus."""
    by_rank = F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"], r["period"]))
    longest = F.array_min(by_rank).cast("struct<less: long, start: long, period: long>")
    line = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    flat = found.withColumn("longest", longest)
    return flat.select(
        id_column,
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        (-F.col("longest.less")).alias("length"),
        F.col("longest.period").alias("period"),
        F.expr("-1000 * longest.less div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
