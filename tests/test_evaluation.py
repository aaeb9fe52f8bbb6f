import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.linalg import Vectors

from tripwise.operators.evaluation import (
    area_under_roc,
    classification_metrics,
    confusion_matrix,
    metrics_from_cells,
    roc_curve,
)


def _scored(spark, labels, scores):
    rows = [(float(l), float(s), 1.0 if s > 0.5 else 0.0) for l, s in zip(labels, scores)]
    return spark.createDataFrame(rows, "label double, score double, prediction double")


def test_auc_small_cases(spark):
    assert area_under_roc(_scored(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])).first()["auc"] == pytest.approx(0.75)
    assert area_under_roc(_scored(spark, [0, 1, 0, 1], [0.3] * 4)).first()["auc"] == pytest.approx(0.5)
    assert area_under_roc(_scored(spark, [1, 1], [0.3, 0.6])).first()["auc"] is None


def test_auc_matches_unbinned_mllib(spark):
    import numpy as np

    rng = np.random.default_rng(11)
    labels = rng.integers(0, 2, 2000)
    scores = np.round(rng.random(2000) * 0.5 + labels * 0.2, 2)  # rounded: many ties
    df = _scored(spark, labels, scores)
    ours = area_under_roc(df).first()["auc"]
    vec = spark.createDataFrame(
        [(Vectors.dense([1 - s, s]), float(l)) for l, s in zip(labels.tolist(), scores.tolist())],
        ["rawPrediction", "label"],
    )
    theirs = BinaryClassificationEvaluator(numBins=0).evaluate(vec)
    assert ours == pytest.approx(theirs, abs=1e-12)


def test_metrics_example(spark):
    cells = spark.createDataFrame([(50, 10, 5, 35)], "tn bigint, fp bigint, fn bigint, tp bigint")
    r = metrics_from_cells(cells).first()
    assert (r.accuracy, r.precision, r.recall, r.f1) == pytest.approx((0.85, 0.777778, 0.875, 0.823529), abs=1e-6)


def test_one_predicted_class_still_gives_two_by_two(spark):
    df = _scored(spark, [0, 1, 1], [0.1, 0.2, 0.3])
    cm = {r["label"]: (r["pred_0"], r["pred_1"]) for r in confusion_matrix(df).collect()}
    assert cm == {0.0: (1, 0), 1.0: (2, 0)}
    m = classification_metrics(df).first()
    assert m.recall == 0.0 and m.precision is None and m.f1 is None


def test_roc_curve_rises_from_origin_to_one(spark):
    pts = roc_curve(_scored(spark, [0, 0, 1, 1, 1], [0.1, 0.4, 0.35, 0.8, 0.8])).orderBy("point").collect()
    assert (pts[0].fpr, pts[0].tpr, pts[0].threshold) == (0.0, 0.0, None)
    assert (pts[-1].fpr, pts[-1].tpr) == (1.0, 1.0)
    assert [p.point for p in pts] == list(range(len(pts)))
    for a, b in zip(pts, pts[1:]):
        assert b.fpr >= a.fpr and b.tpr >= a.tpr
    assert pts[1].threshold == 0.8 and pts[1].tpr == pytest.approx(2 / 3)
