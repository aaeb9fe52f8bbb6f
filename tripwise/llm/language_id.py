"""The language of a text by hyperdimensional letter profiles.

Every letter has a random vector of signs. A run of three letters is the product of their vectors,
each rotated by its place; a text is the sum of its runs, and a language the sum of the unit
vectors of its training texts. A text gets the language whose profile has the largest cosine with
it. Letters of any script take part, since a letter's vector is drawn from its code point.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Length of the vectors.
SIZE = 1024
#: Texts per language that the profiles are learned from, those with the lowest hashes of their ids.
TRAINING_TEXTS = 1000
UNKNOWN = "und"
#: Hashes of ids are counted in 2 to the power of this many ranges to find the lowest ones.
_RANGE_BITS = 14
#: Texts, and distinct runs of letters, that are multiplied at a time.
_TEXTS = 128
_RUNS = 4096


@cache
def _lower_letters() -> np.ndarray:
    """By code point: the lower-case letter, or 0 for what isn't a letter."""
    table = np.zeros(0x110000, dtype=np.int64)
    for code in range(0x110000):
        char = chr(code)
        if unicodedata.category(char)[0] == "L":
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


@cache
def _letter(code: int) -> np.ndarray:
    signs = np.random.Generator(np.random.PCG64(code)).integers(0, 2, SIZE, dtype=np.int8)
    return 2 * signs - 1


def letter_runs(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of three letters of a text and their counts.

    Whatever stands between words counts as one blank; so do both ends of the text."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letters = np.zeros(len(codes) + 2, dtype=np.int64)
    letters[1:-1] = _lower_letters()[codes]
    inside = letters > 0
    if not inside.any():
        return letters[:0], letters[:0]
    letters = letters[inside | np.r_[True, inside[:-1]]]
    return np.unique(letters[:-2] << 42 | letters[1:-1] << 21 | letters[2:], return_counts=True)


def _run_vectors(runs: np.ndarray) -> np.ndarray:
    out = np.ones((len(runs), SIZE), dtype=np.int8)
    for place, shift in enumerate((42, 21, 0)):
        letters, which = np.unique(runs >> shift & 0x1FFFFF, return_inverse=True)
        out *= np.stack([np.roll(_letter(int(c)), place) for c in letters])[which]
    return out.astype(np.float32)


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """The unit vector of each text; zeros for a text without letters."""
    found = [letter_runs(text) for text in texts]
    runs, column = np.unique(np.concatenate([r for r, _ in found]), return_inverse=True)
    row = np.repeat(np.arange(len(texts)), [len(r) for r, _ in found])
    counts = np.concatenate([c for _, c in found])
    out = np.zeros((len(texts), SIZE), dtype=np.float32)
    for at in range(0, len(runs), _RUNS):
        here = (column >= at) & (column < at + _RUNS)
        part = np.zeros((len(texts), min(_RUNS, len(runs) - at)), dtype=np.float32)
        part[row[here], column[here] - at] = counts[here]
        out += part @ _run_vectors(runs[at : at + _RUNS])
    norms = np.linalg.norm(out, axis=1, keepdims=True)
    return np.divide(out, norms, out=out, where=norms > 0)


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of a task's text vectors for each language."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        languages, texts = (column.to_pylist() for column in batch.columns)
        for at in range(0, len(texts), _TEXTS):
            for language, vector in zip(languages[at : at + _TEXTS], text_vectors(texts[at : at + _TEXTS])):
                sums[language] = sums.get(language, 0) + vector.astype(np.float64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
        ["language", "vector"],
    )


def learn_profiles(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    texts: int = TRAINING_TEXTS,
) -> dict[str, np.ndarray]:
    """A unit vector per value of the language column, from at most so many texts of each.

    Rows without a language or an id teach nothing, nor do texts without letters."""
    labelled = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("language")
    ).where("id is not null and language is not null")
    hashed = labelled.select("id", "language", F.xxhash64("id").alias("hash")).withColumn("range", F.shiftright("hash", 64 - _RANGE_BITS))
    # Only ids in the lowest ranges of hashes are ranked, so that a frequent language isn't sorted in one task.
    upward = Window.partitionBy("language").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = hashed.groupBy("language", "range").agg(F.count("*").alias("ids")).withColumn("below", F.sum("ids").over(upward))
    bounds = ranges.where(F.coalesce("below", F.lit(0)) < texts).groupBy("language").agg(F.max("range").alias("bound"))
    order = Window.partitionBy("language").orderBy("hash", "id")
    lowest = hashed.join(F.broadcast(bounds), "language").where("range <= bound")  # one bound for each language
    chosen = lowest.withColumn("place", F.row_number().over(order)).where(F.col("place") <= texts)
    # At most `texts` ids for each language.
    sample = labelled.select("id", "text").join(F.broadcast(chosen.select("id", "language")), "id")
    sums = sample.select("language", "text").mapInArrow(_summed, "language string, vector array<double>")
    places = sums.select("language", F.posexplode("vector").alias("place", "value"))
    totals = places.groupBy("language", "place").agg(F.sum("value").alias("value"))
    profiles = {}
    for row in totals.groupBy("language").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("v")).collect():
        vector = np.array([x["value"] for x in row["v"]])
        if np.linalg.norm(vector) > 0:
            profiles[row["language"]] = vector / np.linalg.norm(vector)
    return dict(sorted(profiles.items()))


def identify_language(
    documents: DataFrame, profiles: dict[str, np.ndarray], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Returns per document: its id under id_column, lang_pred and score (the cosine, 0 to 1).

    A text that is null or has no letters is `und` with score 0, and so is every text if there are
    no profiles. Equal cosines go to the language that sorts first."""
    names = list(profiles)
    matrix = np.array([profiles[name] for name in names], dtype=np.float32).reshape(len(names), SIZE)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = [], []
            for at in range(0, batch.num_rows if names else 0, _TEXTS):
                vectors = text_vectors(batch.column(1).slice(at, _TEXTS).to_pylist())
                cosines = vectors @ matrix.T
                best = cosines.argmax(axis=1)
                known = vectors.any(axis=1)
                languages += [names[b] if k else UNKNOWN for b, k in zip(best, known)]
                scores += np.where(known, cosines.max(axis=1).clip(0, 1), 0).tolist()
            if not names:
                languages, scores = [UNKNOWN] * batch.num_rows, [0.0] * batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                ["id", "lang_pred", "score"],
            )

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(identify, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_column)
