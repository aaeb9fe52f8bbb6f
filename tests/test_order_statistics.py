import numpy as np
import pytest
from pyspark.sql import functions as F

from tripwise.operators.ranking import exact_quantiles, exact_quantiles_full, running_totals

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]


def _brute(values, p):
    return float(np.quantile(np.array(values, dtype=float), p, method="linear"))


@pytest.mark.parametrize("method", [exact_quantiles, exact_quantiles_full])
@pytest.mark.parametrize("segments", [1, 3, 16])
def test_exact_quantiles_match_brute_force(spark, segments, method):
    rng = np.random.default_rng(7)
    groups = {
        "hot": list(rng.integers(0, 5, 500)),  # few distinct values, many repeats
        "wide": list(rng.normal(0, 100, 300)),
        "one": [42.0],
        "pair": [1.0, 2.0],
    }
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals] + [("hot", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {
        (r["g"], r["prob"]): r["quantile"]
        for r in method(df, F.col("v"), PROBS, ["g"], segments=segments).collect()
    }
    for g, vals in groups.items():
        for p in PROBS:
            assert got[(g, p)] == pytest.approx(_brute(vals, p), rel=1e-12, abs=1e-12)


def test_quartiles_of_small_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "v double")
    got = sorted(r["quantile"] for r in exact_quantiles(df, F.col("v"), [0.25, 0.5, 0.75]).collect())
    assert got == [1.75, 2.5, 3.25]


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_equal_cumulative_sums(spark, descending):
    rng = np.random.default_rng(3)
    vals = sorted(set(rng.integers(0, 10_000, 400).tolist()))
    weights = rng.integers(1, 9, len(vals)).tolist()
    df = spark.createDataFrame([(float(v), int(w)) for v, w in zip(vals, weights)], "v double, w bigint")
    got = {r["v"]: r["cum_w"] for r in running_totals(df, "v", ["w"], descending=descending, segments=5).collect()}
    order = list(zip(vals, weights))
    if descending:
        order = order[::-1]
    total = 0
    for v, w in order:
        total += w
        assert got[float(v)] == total


def test_coarse_sketch_still_gives_exact_quantiles(spark):
    rng = np.random.default_rng(5)
    vals = rng.exponential(10.0, 3000).tolist()
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    got = {r["prob"]: r["quantile"] for r in exact_quantiles(df, F.col("v"), PROBS, accuracy=20).collect()}
    for p in PROBS:
        assert got[p] == pytest.approx(_brute(vals, p), rel=1e-12)


def test_large_longs_keep_exact_order(spark):
    base = 2**60
    vals = [base + 1024 * d for d in (0, 1, 2, 3, 5, 8, 13)]
    df = spark.createDataFrame([(v,) for v in vals], "v bigint")
    got = {r["prob"]: r["quantile"] for r in exact_quantiles(df, F.col("v"), [0.0, 0.5, 1.0]).collect()}
    assert got == {0.0: float(vals[0]), 0.5: float(vals[3]), 1.0: float(vals[-1])}
