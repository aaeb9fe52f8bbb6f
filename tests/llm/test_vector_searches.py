"""Vector searches compared with all pairs, over small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripwise.llm.hard_negatives import hard_negatives, packed_scores
from tripwise.llm.nearest_vectors import nearest_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, id string, block string"
ODD = [None, [], [float("nan")] * 8, [1.0] * 7 + [None], [float("inf")] * 8]


def _rows(size=300):
    """Clustered vectors with many equal ones, odd ones, and extra columns named like helper columns."""
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((size, 8)) + 2 * rng.standard_normal((6, 8))[np.arange(size) % 6]
    vectors[size // 2 :: 2] = vectors[0]
    vectors[5] = 0
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(vectors)]
    rows += [(1000 + 50 * i, v, 1) for i, v in enumerate(ODD)] + [(2000, [1.0, 2.0], 1), (2050, [3.0, 1.0], 2), (None, vectors[0].tolist(), 1)]
    rows += [rows[20], rows[0]]
    rows += [(400, vectors[1].tolist(), None)]
    return [(*r, "x", None) for r in rows]


def _usable(rows):
    fine = {(i, tuple(v), label) for i, v, label, *_ in rows if i is not None and v and all(x is not None and np.isfinite(x) for x in v)}
    return sorted(fine, key=lambda r: (r[0], r[1]))


def test_nearest_vectors_match_all_pairs(spark):
    rows = _rows()
    got = {}
    for r in nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, most=7).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], round(r["score"], 9)))
    usable = [r for r in _usable(rows) if any(r[1])]
    for i, v, _ in usable:
        if i % 20 == 0:
            others = [(-round(float(np.dot(v, w)), 9), j) for j, w, _ in usable if j != i and len(w) == len(v)]
            assert sorted(got.pop(i, [])) == [(k + 1, j, -s) for k, (s, j) in enumerate(sorted(others)[:7])]
    assert not got


@pytest.mark.parametrize("scale", [256, 1 << 24])
def test_hard_negatives_match_all_pairs(spark, scale):
    rows = _rows()
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0, scale=scale)
    got = sorted(tuple(r) for r in found.collect())
    whole = [(i, [int(np.floor(scale * x)) for x in v], label) for i, v, label in _usable(rows) if label is not None]
    want = []
    for i, v, label in whole:
        if i % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in whole if j != i and len(w) == len(v))
            for score, j, _ in [s for s in scores if s[2] == label][:5]:
                fits = [s for s in scores if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score]
                want += [(i, j, k + 1, n, -score, -s) for k, (s, n, _) in enumerate(fits[:3])]
    assert want and got == sorted(want)


def test_packed_scores_are_exact_at_every_width():
    rng = np.random.default_rng(5)
    for reach in (1, 3, 300, 10**5, 10**8, 10**12):
        a, b = (rng.integers(-reach, reach + 1, (n, 16)).astype(float) for n in (9, 23))
        limit = (1 << 63) - 1
        want = [[max(-limit, min(limit, sum(int(x) * int(y) for x, y in zip(r, s)))) for s in b] for r in a]
        assert packed_scores(a, b).tolist() == want


def test_searches_without_rows(spark):
    for rows in ([], [(0, [1.0], 1, None, None)]):
        table = spark.createDataFrame(rows, SCHEMA)
        assert nearest_vectors(table, F.col("vec_id") % 20 == 0).collect() == []
        assert hard_negatives(table, F.col("vec_id") % 50 == 0).collect() == []
