import math

import pytest
from pyspark.sql import functions as F

from tripwise.model.encoding import assemble_features, one_hot_layout
from tripwise.model.split import train_test_split, with_folds
from tripwise.operators.reports import category_index
from tripwise.plans import inputs


def test_split_is_repeatable_and_independent_of_partitioning(spark, data_root):
    labelled = inputs.labelled_training_year(spark, f"{data_root}/sf0.01").cache()
    a = train_test_split(labelled.coalesce(1)).groupBy("is_train").count().collect()
    b = train_test_split(labelled.repartition(7)).groupBy("is_train").count().collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    n = labelled.count()
    share = dict(map(tuple, a))[True] / n
    assert abs(share - 0.7) < 0.03
    folds = with_folds(train_test_split(labelled)).groupBy("fold").count().collect()
    assert sorted(r.fold for r in folds) == [0, 1, 2] and sum(r["count"] for r in folds) == n


def test_layout_and_vectors_agree_with_brute_force(spark, small_dir):
    from tripwise.schema import CALENDAR_COLUMNS, CATEGORY_COLUMNS, NUMERIC_FEATURES

    labelled = inputs.labelled_training_year(spark, small_dir)
    index = category_index(labelled)
    layout = {r.column_name: r for r in one_hot_layout(labelled, index).collect()}
    year_max = labelled.agg(F.max("year")).first()[0]
    assert layout["year"].slots == year_max + 1
    total = sum(r.slots for r in layout.values())
    cats = {(r.column_name, r.value): r.category for r in index.collect()}

    expected = []
    for row in labelled.collect():
        nums = [row[c] for c in NUMERIC_FEATURES]
        if any(v is None or math.isnan(v) for v in nums):
            continue
        vec = [0.0] * total
        for c in CATEGORY_COLUMNS:
            if (c, row[c]) in cats:
                vec[layout[c].first_slot + cats[(c, row[c])]] = 1.0
        for c in CALENDAR_COLUMNS:
            if row[c] is not None and row[c] < layout[c].slots:
                vec[layout[c].first_slot + row[c]] = 1.0
        expected.append((tuple(vec + nums), row["label"]))
    got = [(tuple(r.features), r.label) for r in assemble_features(labelled).collect()]
    assert sorted(got) == sorted(expected)


def test_cross_validation_laws(spark, data_root):
    from tripwise.plans.model import cross_validate, train_and_evaluate

    d = f"{data_root}/sf0.01"
    cv = {(r.reg_param, r.elastic_net_param): r.mean_auc for r in cross_validate(spark, d).collect()}
    assert len(cv) == 6
    assert abs(cv[(0.0, 0.0)] - cv[(0.0, 1.0)]) <= 0.005
    assert cv[(0.5, 1.0)] == pytest.approx(0.5) and cv[(1.0, 1.0)] == pytest.approx(0.5)
    report = train_and_evaluate(spark, d).first()
    assert report.tn + report.fp + report.fn + report.tp == report.holdout_rows
    assert 0.0 <= report.auc <= 1.0
