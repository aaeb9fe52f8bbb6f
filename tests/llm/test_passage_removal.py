"""What is left after repeated passages are removed. All texts are made up."""

import random

from tripwise.llm import repeated_passages as operator
from tripwise.llm.repeated_passages import paragraph_starts, repeated_passages
from tripwise.llm.words import word_hashes


def _words(rng, n):
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]


def _paragraphs(words):
    starts = paragraph_starts(word_hashes(" ".join(words))).tolist()
    return [tuple(words[a:b]) for a, b in zip(starts, [*starts[1:], len(words)]) if b - a >= 5]


def test_one_occurrence_of_every_paragraph_stays(spark):
    rng = random.Random(2)
    first, second, third = (_words(rng, n) for n in (60, 120, 50))
    texts = {
        1: first,
        2: first + second,
        3: first + second,
        4: _words(rng, 30) + second + third,
        5: third + first + _words(rng, 9),
        6: second[40:] + third[:30],
    }
    rows = [(i, " ".join(w)) for i, w in texts.items()]
    found = {r["doc_id"]: r["passages"] for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    before, after = {}, {}
    for i, words in texts.items():
        gone = {k for p in found.get(i, []) if not p["first"] for k in range(p["start"], p["end"])}
        at = 0
        for paragraph in _paragraphs(words):
            at = next(k for k in range(at, len(words)) if tuple(words[k : k + len(paragraph)]) == paragraph)
            before[paragraph] = before.get(paragraph, 0) + 1
            after[paragraph] = after.get(paragraph, 0) + (not gone & set(range(at, at + len(paragraph))))
            at += 1
    assert max(before.values()) >= 4
    # A paragraph that is gone altogether has a near copy that stays.
    shingles = {p: {p[k : k + 5] for k in range(len(p) - 4)} for p in after}
    left = [shingles[p] for p, n in after.items() if n]
    for paragraph, n in after.items():
        own = shingles[paragraph]
        assert n or any(4 * len(own & other) >= 3 * len(own | other) for other in left)
    # Repeats are gone but for the edges of a passage, where paragraphs differ from text to text.
    assert sum(after.values()) - len(after) <= 1


def test_versions_of_passages_are_not_compared_all_with_all(spark, monkeypatch):
    compared = []
    find = operator._still_apart

    def counted(*args):
        found = find(*args).localCheckpoint()
        compared.append(found.count())
        return found

    monkeypatch.setattr(operator, "_still_apart", counted)
    rng = random.Random(3)
    # Each passage stands in a hundred texts that go on differently.
    passages = [_words(rng, 60) for _ in range(8)]
    rows = [(i, " ".join(_words(rng, 15) + passages[i % 8] + _words(rng, 15))) for i in range(800)]
    assert repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).count() == len(rows)
    assert compared[0] < len(rows) / 8
