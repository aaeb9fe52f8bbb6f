"""Evaluating a binary classifier from a scored table of (label, score, prediction).

Counts are taken by value (label 1.0 is the positive class), so the result never depends on row
order, and every ratio with a zero denominator is NULL rather than an error. The ROC curve and its
area are exact: tied scores enter together, with no binning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.operators.ranking import running_totals
from tripwise.storage import checkpointed


def stand_in_scores(labelled: DataFrame) -> DataFrame:
    """A fixed, model-free score for checking the evaluators: (5 + request hour + 25 with a
    congestion fee + 35 with an airport fee) / 100, predicting 1.0 above 0.5."""
    score = (
        F.lit(5)
        + F.col("request_hour")
        + F.when(F.col("congestion_surcharge_flag") == "Y", 25).otherwise(0)
        + F.when(F.col("airport_fee_flag") == "Y", 35).otherwise(0)
    ) / F.lit(100.0)
    return labelled.withColumn("score", score).withColumn(
        "prediction", F.when(F.col("score") > 0.5, 1.0).otherwise(0.0)
    )


def _cells(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    pos_l = F.col(label) == 1.0
    neg_l = F.col(label) == 0.0
    pos_p = F.col(prediction) == 1.0
    neg_p = F.col(prediction) == 0.0
    return scored.agg(
        F.count_if(neg_l & neg_p).alias("tn"),
        F.count_if(neg_l & pos_p).alias("fp"),
        F.count_if(pos_l & neg_p).alias("fn"),
        F.count_if(pos_l & pos_p).alias("tp"),
    )


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Always 2 x 2: one row per label 0.0 and 1.0 with pred_0 and pred_1 counts (0 when empty)."""
    cells = _cells(scored, label, prediction)
    return cells.select(
        F.inline(
            F.array(
                F.struct(F.lit(0.0).alias("label"), F.col("tn").alias("pred_0"), F.col("fp").alias("pred_1")),
                F.struct(F.lit(1.0).alias("label"), F.col("fn").alias("pred_0"), F.col("tp").alias("pred_1")),
            )
        )
    )


def metrics_from_cells(cells: DataFrame) -> DataFrame:
    """Accuracy, precision, recall, F1 and the majority-class share from tn/fp/fn/tp columns."""
    n = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    precision = F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp"))
    recall = F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn"))
    return (
        cells.withColumn("accuracy", F.try_divide((F.col("tp") + F.col("tn")).cast("double"), n))
        .withColumn("precision", precision)
        .withColumn("recall", recall)
        .withColumn(
            "f1",
            F.try_divide(2.0 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
        )
        .withColumn(
            "majority_share",
            F.try_divide(F.greatest(F.col("tp") + F.col("fn"), F.col("tn") + F.col("fp")).cast("double"), n),
        )
    )


def classification_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: tn, fp, fn, tp, accuracy, precision, recall, f1, majority_share."""
    return metrics_from_cells(_cells(scored, label, prediction))


def score_counts(scored: DataFrame, label: str = "label", score: str = "score", group_cols=()) -> DataFrame:
    """One row per (group and) distinct non-NULL score: positives and negatives holding it."""
    return (
        scored.where(F.col(score).isNotNull() & F.col(label).isin(0.0, 1.0))
        .groupBy(*group_cols, F.col(score).alias("score"))
        .agg(
            F.count_if(F.col(label) == 1.0).alias("pos"),
            F.count_if(F.col(label) == 0.0).alias("neg"),
            F.lit(1).alias("one"),
        )
    )


def _ranked_scores(scored: DataFrame, label: str, score: str, group_cols=()) -> DataFrame:
    # Ranking reads the counts several times; the scored rows are read once.
    counts = checkpointed(score_counts(scored, label, score, group_cols))
    return running_totals(counts, "score", ["pos", "neg", "one"], group_cols, descending=True)


def roc_curve(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Point 0 at (0, 0), then one point per distinct score by falling score: fpr and tpr over the
    rows scoring at least that threshold. fpr is NULL without negatives, tpr without positives."""
    ranked = checkpointed(_ranked_scores(scored, label, score))
    totals = ranked.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    positives, negatives = totals.select("P").scalar(), totals.select("N").scalar()
    points = ranked.select(
        F.col("cum_one").cast("int").alias("point"),
        F.col("score").cast("double").alias("threshold"),
        F.try_divide(F.col("cum_neg").cast("double"), negatives).alias("fpr"),
        F.try_divide(F.col("cum_pos").cast("double"), positives).alias("tpr"),
    )
    origin = totals.select(
        F.lit(0).alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"),
    )
    return origin.unionByName(points)


def area_under_roc(scored: DataFrame, label: str = "label", score: str = "score", group_cols=()) -> DataFrame:
    """Probability that a random positive outscores a random negative, ties counting one half
    (the trapezoid area under the exact ROC curve). NULL when a class is absent."""
    ranked = _ranked_scores(scored, label, score, group_cols)
    # Negatives at a score beat the positives ranked strictly above them and tie with those at it.
    wins = F.col("neg") * ((F.col("cum_pos") - F.col("pos")) + F.col("pos") * 0.5)
    return ranked.groupBy(*group_cols).agg(
        F.try_divide(F.sum(wins), F.sum("pos").cast("double") * F.sum("neg").cast("double")).alias("_auc"),
        F.sum("pos").alias("_p"),
        F.sum("neg").alias("_n"),
    ).select(
        *group_cols,
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_auc")).alias("auc"),
    )


def best_f1_threshold(scored: DataFrame, label: str = "label", score: str = "score") -> float:
    """The threshold in [0, 1] above which predicting the positive class gives the highest F1, over all
    thresholds; the highest of equally good ones. Scores are probabilities. 0.5 without positives."""
    ranked = checkpointed(_ranked_scores(scored, label, score))
    positives = ranked.agg(F.sum("pos")).first()[0]
    if not positives:
        return 0.5
    f1 = 2.0 * F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg") + positives)
    lowest = ranked.select(f1.alias("f1"), "score").orderBy(F.desc("f1"), F.desc("score")).first()["score"]
    # Rows at this score must lie above the threshold, those at the next lower score must not.
    return ranked.where(F.col("score") < lowest).agg(F.max("score")).first()[0] or 0.0
