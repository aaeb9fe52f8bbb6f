"""Laws of the jobs that use the stored tip model, on the smallest tables."""

import math

import pytest
from pyspark.sql import functions as F
from tripwise.model.encoding import ENCODED_COLUMNS, numeric_features_complete
from tripwise.operators import evaluation
from tripwise.operators.features import label_trips
from tripwise.plans import inputs, model
from tripwise.schema import LABELLED_COLUMNS, NUMERIC_FEATURES


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


def test_drift_counts_match_the_scored_months(spark, tables):
    drift = {r.source_month: r for r in model.model_drift_by_month(spark, tables).collect()}
    usable = label_trips(inputs.trusted(spark, tables)).where(numeric_features_complete())
    m = F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1)
    want = (
        usable.where((m >= "2021-01") & (m <= "2023-01"))
        .groupBy(m.alias("source_month"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1.0).alias("positives"))
        .collect()
    )
    assert {r.source_month: (r.rows, r.positives) for r in want} == {k: (v.rows, v.positives) for k, v in drift.items()}
    assert all(v.auc is None or 0.0 <= v.auc <= 1.0 for v in drift.values())


def test_calibration_bins_cover_the_holdout(spark, tables):
    bins = model.tip_model_calibration(spark, tables).collect()
    holdout = model.score_holdout(spark, tables).count()
    assert sum(b.rows for b in bins) == holdout
    for b in bins:
        assert b.bin_low <= b.mean_probability <= b.bin_high
        assert 0.0 <= b.observed_share <= 1.0


def test_batch_scoring_of_one_month(spark, tables):
    scored = model.batch_score_month(spark, tables, "2023-01").cache()
    m = F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1)
    usable = label_trips(inputs.trusted(spark, tables)).where(numeric_features_complete() & (m == "2023-01"))
    assert scored.count() == usable.count()
    assert scored.columns == LABELLED_COLUMNS + ["probability", "prediction"]
    assert scored.where((F.col("probability") > 0.5) != (F.col("prediction") == 1.0)).count() == 0
    assert scored.where(m != "2023-01").count() == 0


def test_retrained_model_is_compared_on_the_month_after(spark, tables):
    rows = {r["model"]: r for r in model.retrain_tip_model(spark, tables, "2022-03").collect()}
    m = F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1)
    usable = label_trips(inputs.trusted(spark, tables)).where(numeric_features_complete() & (m == "2022-03"))
    assert rows.keys() == {"2020", "retrained"}
    assert {(r["rows"], r["positives"]) for r in rows.values()} == {(usable.count(), usable.where("label = 1").count())}
    assert [r["chosen"] for r in rows.values()].count(True) == 1
    if rows["retrained"]["auc"] is not None:
        assert rows["retrained"]["chosen"] == (rows["retrained"]["auc"] > rows["2020"]["auc"])
    # Both models stay in the store, each with the rows of its own months.
    new, old = model.retrained_model(spark, tables, "2022-03"), model.tip_model(spark, tables)
    assert new.uri != old.uri
    year = label_trips(inputs.trusted(spark, tables)).where((m >= "2021-03") & (m <= "2022-02") & numeric_features_complete())
    assert new.summary.first()["training_rows"] == year.count()


def test_month_ranges_cross_a_year():
    assert inputs.month_range("2021-02", count=3) == inputs.month_range("2021-02", first="2020-12") == ["2020-12", "2021-01", "2021-02"]


def test_coefficients_by_value_give_the_probabilities(spark, tables):
    terms = {(r["column_name"], r["value"]): r["coefficient"] for r in model.tip_model_coefficients(spark, tables).collect()}
    scored = model.score_holdout(spark, tables).collect()
    assert scored
    for r in scored:
        s = terms["intercept", None] + sum(r[c] * terms[c, None] for c in NUMERIC_FEATURES)
        s += sum(terms.get((c, str(r[c])), 0.0) for c in ENCODED_COLUMNS if r[c] is not None)
        assert 1 / (1 + math.exp(-s)) == pytest.approx(r["probability"], abs=1e-6)


def test_threshold_with_the_best_f1(spark, tables):
    rows = {r["choice"]: r for r in model.tip_threshold_choice(spark, tables).collect()}
    report = model.train_and_evaluate(spark, tables).first()
    assert rows["default"]["threshold"] == 0.5
    for column in ("tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1"):
        assert rows["default"][column] == report[column]
    assert sum(rows["tuned"][c] for c in ("tn", "fp", "fn", "tp")) == report["holdout_rows"]

    scored = [(1.0, 0.9), (0.0, 0.8), (1.0, 0.6), (1.0, 0.6), (0.0, 0.3), (0.0, 0.3), (0.0, 0.3), (1.0, 0.1)]
    table = spark.createDataFrame(scored, "label double, score double")
    assert evaluation.best_f1_threshold(table) == 0.3
    assert evaluation.best_f1_threshold(table.where("label = 1")) == 0.0
    assert evaluation.best_f1_threshold(table.where("label = 0")) == 0.5
