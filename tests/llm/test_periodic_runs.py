"""Runs compared with a search over every period, on short made-up texts of few different words."""

import random

import numpy as np

from tripwise.llm.periodic_runs import periodic_runs, word_runs


def _every_run(words):
    """(start, length, period) of every run of 12 or more words, trying each period in turn."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i + period - start
                if length >= max(12, 2 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def _collapse(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_match_a_search_over_every_period(spark):
    random.seed(4)
    texts = {0: None, 1: "", 2: " \t\n", 3: "é " * 5000, 4: "a b " * 6, 5: "a b " * 5 + "a", 6: "A a " * 3 + "  " * 12, 7: "x" * 100_000}
    for i in range(8, 400):
        unit = [random.choice("abcdé") for _ in range(random.randint(1, 9))]
        words = [random.choice("ab" if i % 3 else "abcdefgh") for _ in range(random.randint(0, 60))]
        at = random.randint(0, len(words))
        texts[i] = random.choice([" ", "\n", " \t "]).join(words[:at] + unit * random.randint(0, 9) + words[at:])
    rows = [(i, t, i) for i, t in texts.items()] + [(None, "a " * 12, 0), (5, "b " * 13, 0)]
    got = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs long")).collect()
    assert len(got) == len(rows)
    seen = {r["doc_id"]: r for r in got if r["collapsed"] != "b" and r["doc_id"] is not None}
    some = 0
    for i, text in texts.items():
        words = (text or "").replace("\n", " ").replace("\t", " ").split(" ")
        words = [w for w in words if w]
        want = _every_run(words)
        some += bool(want)
        assert [tuple(r) for r in seen[i]["runs"]] == want, text
        assert seen[i]["collapsed"] == _collapse(words, want)
    assert some > 100
    assert [tuple(r["runs"][0]) for r in got if r["doc_id"] is None] == [(0, 12, 1)]


def test_long_texts_with_many_repeats():
    for unit in ([0], [0, 1], list(range(5000)), [0] * 999 + [1]):
        size = 200_000
        words = np.append(np.resize(unit, size), 10**6)
        start, length, period = word_runs(words)
        assert (0, size, len(unit)) in set(zip(start.tolist(), length.tolist(), period.tolist()))
    # Fibonacci words hold about as many runs as words can.
    a, b = [0], [0, 1]
    while len(b) < 2000:
        a, b = b, b + a
    assert list(zip(*(x.tolist() for x in word_runs(np.append(b, 9))))) == _every_run(b)


def test_no_documents(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
