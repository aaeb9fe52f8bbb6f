"""Documents packed into training sequences of a fixed number of tokens.

Which lengths go together is planned from the histogram of piece lengths alone, which has one entry
per possible length however large the corpus is. Patterns of one to three lengths that fill a
sequence are enumerated over classes of similar lengths, non-negative least squares fits how often
to repeat each so that together they use up the histogram, and the counts are rounded down. What is
left goes, longest first, where it fits best. The plan then gives every piece its place from the
piece's rank among those of its length.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from struct import pack as pack_bytes

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwise.llm.scratch import Scratch

#: Classes of similar lengths over which patterns are fitted.
CLASSES = 64
#: Words whose ids a Python worker remembers.
_REMEMBERED = 700_000


class _Encoder:
    """Encodes texts word by word, as the vocabulary never joins what white space separates.

    Each word is encoded once and remembered. Words first seen early are the frequent ones, so the
    later half is forgotten when there are too many."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        #: Names of added tokens in lower case. A text that may hold one is encoded whole, by the definition's rules.
        self._names = [t.content.lower().encode() for t in self._tokenizer.get_added_tokens_decoder().values()]
        # Single words are encoded in lower case, which must not turn another spelling into such a name.
        self._tokenizer.encode_special_tokens = True
        self._known: dict[bytes, bytes] = {}
        self._model = self._tokenizer.model
        self._direct = False
        plain, mark, both, capital = self._encode([b"a", b",", b"a,", b"A"])
        #: Whether A-Z mean the same as a-z, and whether a closing mark stands apart from its word.
        self._folds, self._parts = plain == capital, plain + mark == both
        #: Whether words of a-z reach the model as they are, which saves preparing each.
        before = self._tokenizer.pre_tokenizer
        self._direct = self._folds and before is not None and before.pre_tokenize_str("word") == [("word", (0, 4))]

    def _encode(self, words: list[bytes]) -> list[bytes]:
        easy = [self._direct and w.isalpha() and w.isascii() for w in words]
        rest = [w.decode("utf-8", "replace") for w, e in zip(words, easy) if not e]
        prepared = iter(self._tokenizer.encode_batch_fast(rest, add_special_tokens=False))
        ids = ([t.id for t in self._model.tokenize(w.decode())] if e else next(prepared).ids for w, e in zip(words, easy))
        return [pack_bytes("<%dI" % len(x), *x) for x in ids]

    def _encode_whole(self, text: bytes) -> bytes:
        self._tokenizer.encode_special_tokens = False
        try:
            return self._encode([text])[0]
        finally:
            self._tokenizer.encode_special_tokens = True

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        data = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
        lowered = [d.lower() for d in data]
        whole = {i: self._encode_whole(data[i]) for i, d in enumerate(lowered) if any(name in d for name in self._names)}
        split = [[] if i in whole else (lowered[i] if self._folds else d).split() for i, d in enumerate(data)]
        known = self._known
        if len(known) > _REMEMBERED:
            for word in list(known)[_REMEMBERED // 2 :]:
                del known[word]
        new = {word for words in split for word in words if word not in known}
        closed = {w for w in new if w[-1:] in (b",", b".") and w[-2:-1].isalpha()} if self._parts else set()
        plain = (new - closed) | {part for w in closed for part in (w[:-1], w[-1:]) if part not in known}
        plain = sorted(plain)
        for at in range(0, len(plain), 10_000):
            known.update(zip(plain[at : at + 10_000], self._encode(plain[at : at + 10_000])))
        for word in closed:
            known[word] = known[word[:-1]] + known[word[-1:]]
        return [whole[i] if i in whole else b"".join([known[word] for word in words]) for i, words in enumerate(split)]


@cache
def _encoder(definition: str) -> _Encoder:
    return _Encoder(definition)


def tokenized_pieces(
    documents: DataFrame, tokenizer: str, capacity: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Cut each document's tokens, closed by an id 0, into pieces of at most `capacity`.

    tokenizer is the path of a definition for the `tokenizers` library whose tokens never span white
    space. It is read here and sent to the tasks, so they need no copy of the file.

    Returns the id under id_column, piece, start, length, ids (little-endian unsigned 32-bit
    numbers), and task and turn, which number the pieces of a length. A null text counts as empty
    and gives one piece with the closing id; so does any text without tokens."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, turns = _encoder(definition), TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                rows = []
                part = batch.slice(at, 64)
                for i, data in enumerate(encode(part.column(1).to_pylist())):
                    data += bytes(4)
                    for piece, start in enumerate(range(0, len(data), 4 * capacity)):
                        ids = data[start : start + 4 * capacity]
                        length = len(ids) // 4
                        rows.append((i, piece, start // 4, length, ids, task, turns[length]))
                        turns[length] += 1
                columns = list(zip(*rows))
                kinds = (pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(columns[0])), *(pa.array(c, k) for c, k in zip(columns[1:], kinds))],
                    ["id", "piece", "start", "length", "ids", "task", "turn"],
                )

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length int, ids binary, task int, turn long"
    return rows.mapInArrow(cut, schema).withColumnRenamed("id", id_column)


def non_negative_least_squares(matrix: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """x >= 0 with the smallest |matrix x - wanted|, by Lawson and Hanson's active sets."""
    x = np.zeros(matrix.shape[1])
    used = np.zeros(len(x), dtype=bool)
    close = 1e-9 * max(1.0, float(np.abs(matrix.T @ wanted).max(initial=0)))
    for _ in range(3 * len(x)):
        gain = np.where(used, -np.inf, matrix.T @ (wanted - matrix @ x))
        if gain.max(initial=-np.inf) <= close:
            break
        used[gain.argmax()] = True
        while True:
            trial = np.zeros(len(x))
            trial[used] = np.linalg.lstsq(matrix[:, used], wanted, rcond=None)[0]
            if trial[used].min(initial=0) >= 0:
                break
            shrinks = used & (trial < 0)
            x += (x[shrinks] / (x[shrinks] - trial[shrinks])).min() * (trial - x)
            used &= x > close * 1e-3
            x[~used] = 0
        x = trial
    return x


class _Sequences:
    """Sequences with the same contents, as counts, sorted by how much room they have."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.by_room: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)

    def add(self, count: int, lengths: tuple[int, ...]) -> None:
        if count:
            self.by_room[self.capacity - sum(lengths)].append((count, lengths))

    def put(self, length: int, count: int) -> None:
        """Add so many pieces of a length where they leave the least room."""
        for room in sorted(r for r, groups in self.by_room.items() if r >= length and groups):
            groups = self.by_room[room]
            while groups and count:
                there, lengths = groups.pop()
                now = min(there, count)
                if there > now:
                    groups.append((there - now, lengths))
                self.add(now, (*lengths, length))
                count -= now
            if not count:
                return
        each = self.capacity // length
        self.add(count // each, (length,) * each)
        self.add(min(1, count % each), (length,) * (count % each))


def plan_sequences(counts: np.ndarray) -> list[tuple[int, tuple[int, ...]]]:
    """Groups of equal sequences, as a count and the lengths of their pieces.

    counts[n] is the number of pieces of length n; the last index is the capacity of a sequence."""
    left = np.array(counts, dtype=np.int64)
    capacity = len(left) - 1
    classes = min(CLASSES, capacity)
    class_of = (np.arange(capacity + 1) * classes + capacity - 1) // capacity
    patterns = [(a,) for a in (classes,)]
    patterns += [(a, classes + 1 - a) for a in range((classes + 2) // 2, classes + 1)]
    patterns += [
        (a, b, classes + 1 - a - b)
        for a in range(1, classes)
        for b in range(1, a + 1)
        if 1 <= classes + 1 - a - b <= b
    ]
    matrix = np.zeros((classes, len(patterns)))
    for column, pattern in enumerate(patterns):
        np.add.at(matrix[:, column], np.array(pattern) - 1, 1)
    wanted = np.bincount(class_of[1:], left[1:], classes + 1)[1:]
    repeats = np.floor(non_negative_least_squares(matrix, wanted) + 1e-6).astype(np.int64)

    sequences = _Sequences(capacity)
    for column in np.flatnonzero(repeats):
        groups = [(int(repeats[column]), ())]
        for place, group_class in enumerate(patterns[column]):
            last, after = place == len(patterns[column]) - 1, []
            for count, lengths in groups:
                room = capacity - sum(lengths)
                # The last piece has to fill the sequence exactly; others are as the pattern says.
                fits = np.array([room]) if last else np.flatnonzero(class_of == group_class)[::-1]
                for length in fits[(left[fits] > 0) & (fits <= room)]:
                    now = min(count, int(left[length]))
                    left[length] -= now
                    count -= now
                    after.append((now, (*lengths, int(length))))
                    if not count:
                        break
                for length in lengths:  # nothing fits: they are packed with the rest
                    left[length] += count
            groups = [g for g in after if g[0]]
        for count, lengths in groups:
            sequences.add(count, lengths)
    for length in np.flatnonzero(left)[::-1]:
        sequences.put(int(length), int(left[length]))
    return [group for groups in sequences.by_room.values() for group in groups]


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds sequence_id and offset to pieces from tokenized_pieces, which must be a written table.

    Only the counts per length reach the driver. Pieces of a length are told apart by task and turn,
    so a length that a third of all pieces share needs no common group."""
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in by_task.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n

    # Runs of equal pieces: ranks from `first` on of a length go to the sequences from `sequence` on.
    taken, runs, sequence = np.zeros_like(counts), [], 0
    for count, lengths in plan_sequences(counts):
        offset = 0
        for length in lengths:
            runs.append((length, taken[length], sequence, offset))
            taken[length] += count
            offset += length
        sequence += count
    runs = np.array(sorted(runs), dtype=np.int64).reshape(-1, 4)
    keys = (runs[:, 0] << 48) + runs[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (length.to_numpy(np.int64) << 48) + rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": runs[at, 2] + rank.to_numpy() - runs[at, 1], "offset": runs[at, 3]})

    return (
        pieces.join(starts, ["length", "task"])
        .withColumn("place", place("length", F.col("before") + F.col("turn")))
        .select(*(c for c in pieces.columns if c not in ("task", "turn")), "place.sequence_id", "place.offset")
    )


def pack_documents(
    documents: DataFrame, tokenizer: str, capacity: int = 2048, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Pack the tokens of all documents into as few sequences of `capacity` tokens as can be.

    Returns per piece: its document's id under id_column, piece, start, length, ids, sequence_id and
    offset. Only documents longer than a sequence are cut. Null and empty texts take one token, rows
    that repeat an id or have none are packed each on its own, and an empty table gives no pieces."""
    scratch = Scratch(documents.sparkSession, "packing")
    return pack(scratch.keep(tokenized_pieces(documents, tokenizer, capacity, id_column, text_column)), capacity)
