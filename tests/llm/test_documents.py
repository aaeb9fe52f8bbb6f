"""Document operators against brute force, on small corpora made up for these tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tripwise.llm.exact_duplicates import exact_duplicates
from tripwise.llm.language_id import identify_language, learn_profiles
from tripwise.llm.mixing import mix_sources, source_targets
from tripwise.llm.near_duplicates import near_duplicates, parity
from tripwise.llm.packing import pack_documents, plan_sequences
from tripwise.llm.repeated_passages import _still_apart, _verify, repeated_passages
from tripwise.llm.scratch import Scratch

SCHEMA = "doc_id long, text string, lang string, source string, component_id string, kept string"


def _words(rng, n):
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Copies with edits, and odd rows: null, empty, blank, one word, very long, equal but for case."""
    rng = random.Random(3)
    found = [None, "", " \n\t", "word", "Word", "one two three", "ONE two\nthree", "É a b c d e", "é a b c d e"]
    for _ in range(12):
        base = _words(rng, rng.randint(20, 200))
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, len(base) // 25)):
                copy[rng.randrange(len(copy))] = "changed" + rng.choice("abc")
            found.append(" ".join(copy))
    found.append(" ".join(_words(rng, 60_000)))
    return found


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The texts as documents, with extra columns named like those that operators return."""
    sources = [None, "b", "a", "a", "c"]
    rows = [(i, t, "en" if i % 2 else None, sources[i % 5], "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _components(count, linked):
    smallest = list(range(count))
    for _ in range(count):
        for a, b in linked:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    return smallest


def test_near_duplicates_match_all_pairs(documents, texts):
    sets = [_shingles(t) for t in texts]
    pairs = ((i, j) for j in range(len(sets)) for i in range(j) if sets[i] and sets[j])
    linked = [(i, j) for i, j in pairs if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    smallest = _components(len(sets), linked)
    found = {r["doc_id"]: r for r in near_duplicates(documents).collect()}
    assert [found[i]["component_id"] for i in range(len(sets))] == smallest
    assert [found[i]["n_shingles"] for i in range(len(sets))] == [len(s) for s in sets]
    assert all(r["kept"] == (r["component_id"] == i) for i, r in found.items())


def test_exact_duplicates_match_grouping(documents, texts):
    low = [(t or "").translate({c: c + 32 for c in range(65, 91)}) for t in texts]
    for r in exact_duplicates(documents).collect():
        same = [i for i, t in enumerate(low) if t == low[r["doc_id"]]]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (max(same), len(same), r["doc_id"] == max(same))
        assert r["text_sha256"] == hashlib.sha256(low[r["doc_id"]].encode()).hexdigest()


def test_empty_tables_give_empty_results(spark, documents):
    nothing = documents.where("doc_id < 0")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert learn_profiles(nothing) == {}
    for result in (
        near_duplicates(nothing),
        exact_duplicates(nothing),
        repeated_passages(nothing),
        mix_sources(nothing, (5, 2, 1)),
        pack_documents(nothing, tokenizer),
        identify_language(nothing, {}),
    ):
        assert result.count() == 0


def test_shared_passage_is_found_wherever_it_stands(spark):
    rng = random.Random(8)
    shared = _words(rng, 80)
    rows = [(i, " ".join(_words(rng, 37 + i) + (shared if i % 3 == 0 else []) + _words(rng, 41))) for i in range(12)]
    rows += [(12, None), (13, ""), (14, "same " * 300), (15, "short text")]
    found = {r["doc_id"]: r["passages"] for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(found) == {0, 3, 6, 9}
    assert [found[i][0]["first"] for i in (0, 3, 6, 9)] == [True, False, False, False]
    for i, (passage,) in found.items():
        assert 37 + i <= passage["start"] < passage["end"] <= 37 + i + 80


def test_similar_paragraphs_meet_behind_an_unlike_first_one(spark):
    # Made-up contents: 1 is first in the band and unlike the others, of which 2 and 3 are similar.
    sets = {1: range(100, 108), 2: range(8), 3: range(1, 9), 4: range(200, 208)}
    rows = [(c, np.array(s, "<u8").tobytes(), sum(1 << (x % 64) for x in s if x % 64 < 63)) for c, s in sets.items()]
    sets = spark.createDataFrame(rows, "contents long, sets binary, parities long")
    met = spark.createDataFrame([(7, 1, b) for b in (2, 3, 4)], "band long, a long, b long")
    none = spark.createDataFrame([], "node long, component long")
    scratch = Scratch(spark, "test")
    assert _verify(met.select("a", "b"), sets).count() == 0
    found = _verify(_still_apart(met, none, sets, scratch), sets).collect()
    assert [sorted(r) for r in found] == [[2, 3]]


def test_targets_stop_at_three_times_the_source(spark):
    sizes = {"a": 10, "b": 500, "c": 490, None: 0}
    rows = spark.createDataFrame([(k or "", k, v) for k, v in sizes.items()], "source_key string, source string, source_size long")
    found = {r["source"]: r["target"] for r in source_targets(rows, (5, 2, 1)).collect()}
    # a stops at 30; the other 970 words are shared 2 to 1 by b and c and 5 by the null source, which has none.
    assert found["a"] == 30 and found[None] == 0
    assert found["b"] == pytest.approx(970 * 2 / 3) and found["c"] == pytest.approx(970 / 3)


def test_mix_comes_near_its_targets_and_repeats(spark):
    rng = random.Random(5)
    rows = [(i, "w " * int(rng.lognormvariate(4, 1)), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(600)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix_sources(documents, (5, 2, 1)).toPandas()
    again = mix_sources(documents.repartition(7), (5, 2, 1)).toPandas()
    assert found.sort_values("doc_id").reset_index(drop=True).equals(again.sort_values("doc_id").reset_index(drop=True))
    assert (found.taken <= 3 * found["size"]).all()
    sums = found.groupby("source_size").agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(sums.taken / sums.target - 1) < 0.01).all()


def test_packing_is_an_exact_round_trip(documents, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    packed = pack_documents(documents, path, capacity=128).toPandas()
    for doc_id, pieces in packed.sort_values("piece").groupby("doc_id"):
        ids = np.frombuffer(b"".join(pieces.ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0]
        assert (pieces.length[:-1] == 128).all()
    rows = packed.sort_values(["sequence_id", "offset"])
    by_sequence = rows.groupby("sequence_id").length
    assert (rows.offset == by_sequence.cumsum() - rows.length).all() and by_sequence.sum().max() <= 128
    assert by_sequence.ngroups <= packed.length.sum() / 128 * 1.02 + 2


def test_plan_uses_every_piece_once():
    counts = np.random.default_rng(4).integers(0, 90, 513)
    counts[0] = 0
    placed = np.zeros_like(counts)
    plan = plan_sequences(counts)
    for count, lengths in plan:
        assert sum(lengths) <= 512
        np.add.at(placed, np.array(lengths), count)
    assert (placed == counts).all()
    # Piece by piece, longest first, into the fullest sequence with room.
    room = np.zeros(513, dtype=int)
    for length in np.repeat(np.arange(513), counts)[::-1]:
        fits = np.flatnonzero(room[length:])
        best = length + fits[0] if len(fits) else 512
        room[best] -= len(fits) > 0
        room[best - length] += 1
    assert sum(count for count, _ in plan) <= room.sum() * 1.002


def test_language_of_held_out_documents(spark, data_root):
    documents = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).where("lang is not null")
    held_out = {i for (i,) in documents.select("doc_id").collect() if zlib.crc32(str(i).encode()) % 4 == 2}
    profiles = learn_profiles(documents.where(~documents.doc_id.isin(held_out)))
    predicted = identify_language(documents.select("doc_id", "text"), profiles)
    known = dict(documents.select("doc_id", "lang").collect())
    right = [known[r["doc_id"]] == r["lang_pred"] for r in predicted.collect() if r["doc_id"] in held_out]
    assert sum(right) >= 0.95 * len(right) > 100
    odd = identify_language(spark.createDataFrame([(1, None), (2, "12 $%"), (3, "")], "doc_id long, text string"), profiles)
    assert {(r["lang_pred"], r["score"]) for r in odd.collect()} == {("und", 0.0)}


def test_near_duplicates_of_a_large_group_match_all_pairs(spark):
    """Many copies of one text, made up here, whose similarities lie around the threshold."""
    rng = random.Random(5)
    base, texts = _words(rng, 120), []
    for _ in range(150):
        copy = list(base)
        for _ in range(rng.randint(1, 5)):
            copy[rng.randrange(len(copy))] = _words(rng, 1)[0]
        texts.append(" ".join(copy))
    sets = [_shingles(t) for t in texts]
    linked = [(i, j) for j in range(150) for i in range(j) if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r["component_id"] for r in found.orderBy("doc_id").collect()] == _components(150, linked)


def test_parity_never_exceeds_the_difference_of_two_sets():
    rng = np.random.default_rng(5)
    for common, left, right in [(0, 0, 0), (100, 20, 3), (5000, 900, 700)]:
        hashes = np.unique(rng.integers(0, 1 << 63, common + left + right, dtype=np.uint64))
        a, b = hashes[: common + left], np.r_[hashes[:common], hashes[common + left :]]
        differ = sum(int(x).bit_count() for x in (parity(a) ^ parity(b)).view(np.uint64))
        assert differ <= left + right and (differ - left - right) % 2 == 0
