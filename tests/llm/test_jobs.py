"""The corpus jobs over whole tables, against plain Python versions of what they return."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tripwise.llm import jobs
from tripwise.llm.mixing import mix_sources
from tripwise.llm.packing import tokenized_pieces


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def documents(tables):
    return pq.read_table(f"{tables}/documents.parquet", columns=["doc_id", "text", "source"]).to_pylist()


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _digits(match):
    return re.sub("[^0-9]", "", match[0])


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
    "card": (r"[0-9]([ -]?[0-9])+", lambda m: 14 <= len(_digits(m)) <= 19 and _luhn(_digits(m))),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(_digits(m)) <= 15),
}
SECRET = {
    "assign": (
        r"(?ai:(password|passwd|secret|token|api_?key))[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)",
        lambda m: len(m[2]) >= 8,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
}


@pytest.mark.parametrize("job, kinds", [(jobs.personal_data_spans, PERSONAL), (jobs.secret_spans, SECRET)])
def test_fixed_patterns_are_found_in_whole_texts(spark, tables, documents, job, kinds):
    want = []
    for d in documents:
        found = [
            (m.start(), place, f"{kind}:{m.start()}:{m.end()}")
            for place, (kind, (pattern, holds)) in enumerate(kinds.items())
            for m in re.finditer(pattern, d["text"] or "")
            if holds(m)
        ]
        listed = [text for *_, text in sorted(found)]
        counts = [sum(place == k for _, place, _ in found) for k in range(len(kinds))]
        want.append((d["doc_id"], *counts, hashlib.sha256(",".join(listed).encode()).hexdigest(), listed))
    rows = job(spark, tables).collect()
    got = [tuple(r)[: len(kinds) + 2] for r in rows]
    assert sorted(got) == sorted(w[:-1] for w in want)
    spans = {r["doc_id"]: set(r["spans"].split(",")) for r in rows}
    assert all(set(listed) <= spans[i] for i, *_, listed in want)


def test_packed_pieces_hold_the_tokens_of_their_documents(spark, tables, documents):
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path())
    want = []
    for d in documents:
        ids = np.array([*tokenizer.encode(d["text"] or "", add_special_tokens=False).ids, 0], dtype="<u4")
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = ids[start : start + 2048]
            want.append((d["doc_id"], piece, start, len(part), zlib.crc32(part.tobytes())))
    rows = jobs.packed_sequences(spark, tables).collect()
    assert sorted(tuple(r)[:5] for r in rows) == sorted(want)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        places.sort()
        ends = np.cumsum([length for _, length in places])
        assert [offset for offset, _ in places] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_names_of_added_tokens_are_encoded_as_the_tokenizer_does(spark):
    # Made-up texts around the names of the vocabulary's own marks.
    texts = ["<|endoftext|>", "One<|endoftext|>Two, three", "<|EndOfText|> x", "a <|startoftext|>\n<|ENDOFTEXT|>.", "endoftext", "<|endoftext|"]
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path())
    pieces = tokenized_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), jobs.tokenizer_path(), 2048)
    got = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in pieces.collect()}
    assert got == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}


def test_identical_texts_leave_the_largest_id(spark, tables, documents):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    texts = {d["doc_id"]: (d["text"] or "").translate(lower) for d in documents}
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text].append(i)
    want = [(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g]
    rows = jobs.exact_duplicate_documents(spark, tables).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in rows) == sorted(want)


def test_languages_are_predicted_for_every_document(spark, tables, documents):
    rows = {r["doc_id"]: r for r in jobs.document_languages(spark, tables).collect()}
    assert rows.keys() == {d["doc_id"] for d in documents}
    for d in documents:
        r = rows[d["doc_id"]]
        assert r["held_out"] == (zlib.crc32(str(d["doc_id"]).encode()) % 4 == 2) and 0 <= r["score"] <= 1
        if not any(c.isalpha() for c in d["text"] or ""):
            assert r["lang_pred"] == "und"


def test_mixture_keeps_its_limits(spark, tables, documents):
    sizes = {d["doc_id"]: len((d["text"] or "").encode().split()) for d in documents}
    sources = {d["doc_id"]: d["source"] for d in documents}
    total, targets = defaultdict(int), {}
    for r in jobs.source_mixture(spark, tables).collect():
        assert r["size"] == sizes.pop(r["doc_id"]) and 0 <= r["taken"] <= 3 * r["size"]
        total[sources[r["doc_id"]]] += r["taken"]
        targets[sources[r["doc_id"]]] = r["target"]
    assert not sizes
    assert all(abs(total[s] - t) <= 0.02 * t + 50 for s, t in targets.items())


def test_repeated_ids_are_never_taken_too_often(spark):
    """Made-up documents that share one id, or have none, with texts of many lengths."""
    rows = [(i, "w " * (1 + n * 7 % 90), source) for i in (1, None) for source in "abc" for n in range(60)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id int, text string, source string"), (5, 2, 1)).collect()
    assert len(mixed) == len(rows) and {r["copies"] for r in mixed} <= {0, 1, 2, 3}
