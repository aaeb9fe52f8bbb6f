"""Jobs of the good-tip model: encoding layout, split, tuning, fitted model, scoring, drift and
the model report.

All jobs share one fitted model per training population: it is trained on the labelled trips of
the 2020 files the first time a job needs it and stored under the shared checkpoint folder, keyed
by a digest of the source files and the training setup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise import __version__
from tripwise.functions import good_tip_label, source_month
from tripwise.model import comparison, encoding, training
from tripwise.model.split import dealt_evenly, with_folds
from tripwise.model.split import train_test_split as _split
from tripwise.operators import copies, evaluation, reports
from tripwise.operators.cleaning import clean_trips, keep_rule
from tripwise.operators.features import label_trips, trip_features
from tripwise.operators.recent import with_free_driver_minutes, with_recent_requests, with_tip_history
from tripwise.plans import inputs
from tripwise.schema import LABELLED_COLUMNS, MONTH_PARTITION
from tripwise.sources.datasets import read_dataset, write_new_dataset
from tripwise.sources.trips import TRIP_TABLES, ZONES_TABLE, table_path
from tripwise.storage import checkpointed, files_signature, new_run_dir, path_exists, shared_root

SCORED_COLUMNS = LABELLED_COLUMNS + ["probability", "prediction"]
SCORED_MONTH = "2023-01"
DRIFT_MONTHS = ("2021-01", "2023-01")
MODEL_SETUP = f"tripwise-{__version__}-train{inputs.TRAINING_YEAR}"
#: Months of trips that a retrained model learns from.
RETRAINING_MONTHS = 12
#: Spark's setting for the largest generated method, in bytes, and the size up to which the JVM compiles one.
METHOD_LIMIT, COMPILED_BYTES = "spark.sql.codegen.hugeMethodLimit", 8000


def tip_model(spark: SparkSession, data_dir: str) -> training.TrainedModel:
    """The tuned model of the 2020 trips, trained once per distinct input and then reused.

    The store key digests the source tables' files and the training setup."""
    return _stored_model(spark, data_dir, inputs.labelled_training_year(spark, data_dir), MODEL_SETUP, 0.7)


def _keep_methods_compiled(spark: SparkSession) -> None:
    """Have the session split generated methods that the JVM would interpret, as it does above 8000 bytes.

    Deriving and scoring trips makes such methods, which are several times slower. Results stay the same."""
    if int(spark.conf.get(METHOD_LIMIT)) > COMPILED_BYTES:
        spark.conf.set(METHOD_LIMIT, str(COMPILED_BYTES))


def _stored_model(spark: SparkSession, data_dir: str, labelled: DataFrame, setup: str, train_fraction: float) -> training.TrainedModel:
    _keep_methods_compiled(spark)
    sources = [table_path(data_dir, t) for t in (*TRIP_TABLES, ZONES_TABLE)]
    key = files_signature(spark, sources, salt=f"{setup}-{training.setup()}")
    store = f"{shared_root(spark)}/tripwise/models"
    return training.load_or_train(spark, labelled, store, inputs_key=key, train_fraction=train_fraction)


def retrained_model(spark: SparkSession, data_dir: str, month: str) -> training.TrainedModel:
    """A model tuned and fitted on all labelled trips of the twelve months before the given one.

    It is stored beside the 2020 model and the models of other months, none of which it replaces."""
    months = inputs.month_range(month, count=RETRAINING_MONTHS + 1)[:-1]
    cleaned = inputs.in_months(inputs.cleaned(spark, data_dir), months)
    labelled = label_trips(trip_features(cleaned, inputs.zone_map(spark, data_dir)))
    return _stored_model(spark, data_dir, labelled, f"tripwise-{__version__}-train{months[0]}-{months[-1]}", 1.0)


def retrain_tip_model(spark: SparkSession, data_dir: str, month: str = SCORED_MONTH) -> DataFrame:
    """Whether a model of the latest twelve months beats the 2020 model on the month after them."""
    cleaned = inputs.in_month(inputs.cleaned(spark, data_dir), month)
    trusted = trip_features(cleaned, inputs.zone_map(spark, data_dir))
    usable = label_trips(trusted).where(encoding.numeric_features_complete())
    models = {"2020": tip_model(spark, data_dir), "retrained": retrained_model(spark, data_dir, month)}
    old, new = (
        training.probability_of_good_tip(m.model, usable, ["label"]).withColumn("model", F.lit(name)) for name, m in models.items()
    )
    scored = checkpointed(old.unionByName(new))
    counts = scored.groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 1.0).alias("positives"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
    )
    auc = evaluation.area_under_roc(scored, score="probability", group_cols=["model"])
    quality = counts.join(auc, "model", "left")
    # One row a model, also for a month without trips.
    both = {r["model"]: r for r in quality.collect()}
    area = {name: both[name]["auc"] if name in both else None for name in models}
    better = area["retrained"] is not None and area["2020"] is not None and area["retrained"] > area["2020"]
    chosen = "retrained" if better else "2020"
    rows = [
        (name, both[name]["rows"], both[name]["positives"], area[name], both[name]["accuracy"], name == chosen)
        if name in both
        else (name, 0, 0, None, None, name == chosen)
        for name in models
    ]
    return spark.createDataFrame(rows, "model string, rows long, positives long, auc double, accuracy double, chosen boolean")


def trips_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trusted trips of the latest copies, each once, with the demand, driver supply and tips at their
    pickup location before the request."""
    latest = copies.keep_latest_copies(inputs.landing(spark, data_dir))
    timed = with_free_driver_minutes(with_recent_requests(latest).where(keep_rule()), latest)
    known = ("PULocationID", "request_datetime", "dropoff_datetime")
    more = (*known, "recent_requests", "free_driver_minutes")
    trusted = checkpointed(trip_features(clean_trips(timed), inputs.zone_map(spark, data_dir), more))
    return with_tip_history(trusted).drop(*known)


def compare_tip_models(spark: SparkSession, data_dir: str, seed: int = training.DEFAULT_SEED) -> DataFrame:
    """Whether trees, or features from around the request, beat the logistic tip model on 2020 trips."""
    trips = inputs.in_year(trips_in_context(spark, data_dir), inputs.TRAINING_YEAR).where(encoding.numeric_features_complete())
    labelled = trips.withColumn("label", good_tip_label("tips", "base_passenger_fare"))
    parts = with_folds(_split(labelled, 0.7, seed), 3, seed, labelled.columns)
    return comparison.compare_models(checkpointed(dealt_evenly(parts, inputs.landing(spark, data_dir))))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slots and offsets of each one-hot block of the tip model's feature vector."""
    labelled = inputs.labelled_training_year(spark, data_dir)
    return encoding.one_hot_layout(labelled, reports.category_index(labelled))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled 2020 trip's model feature vector as an array, with its label."""
    return encoding.assemble_features(inputs.labelled_training_year(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str, seed: int = training.DEFAULT_SEED) -> DataFrame:
    """The labelled 2020 trips with a repeatable, seeded ~70/30 training flag."""
    return _split(inputs.labelled_training_year(spark, data_dir).select(*LABELLED_COLUMNS), 0.7, seed)


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 3-fold validation AUC of each point of the regularization grid."""
    return tip_model(spark, data_dir).cv_table


def best_model_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chosen point's parameters and the classifier's fixed settings, as (param, value)."""
    tm = tip_model(spark, data_dir)
    lr = tm.model.stages[-1]
    rows = [
        ("regParam", float(lr.getRegParam())),
        ("elasticNetParam", float(lr.getElasticNetParam())),
        ("maxIter", float(lr.getMaxIter())),
        ("tol", float(lr.getTol())),
        ("threshold", float(lr.getThreshold())),
        ("fitIntercept", 1.0 if lr.getFitIntercept() else 0.0),
        ("standardization", 1.0 if lr.getStandardization() else 0.0),
    ]
    return spark.createDataFrame(rows, "param string, value double")


def tip_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted classifier: intercept and one coefficient per feature slot, with the encoded
    column (or numeric feature) each slot belongs to."""
    tm = tip_model(spark, data_dir)
    lr = tm.model.stages[-1]
    attrs = _slot_names(spark, data_dir, tm)
    rows = [("intercept", None, float(lr.intercept))]
    rows += [(attrs[i] if i < len(attrs) else f"slot_{i}", i, float(v)) for i, v in enumerate(lr.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, slot int, coefficient double")


def tip_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every value of the encoded columns, and a unit of each numeric feature, adds to the
    log-odds of a good tip, with the intercept."""
    fitted = tip_model(spark, data_dir).model
    weights = fitted.stages[-1].coefficients.toArray().tolist()
    rows = [("intercept", None, float(fitted.stages[-1].intercept))]
    rows += [(column, value, w) for (column, value), w in zip(encoding.slot_terms(fitted), weights, strict=True)]
    return spark.createDataFrame(rows, "column_name string, value string, coefficient double")


def tip_threshold_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out quality at the default threshold and at the one with the best F1 on the training rows."""
    tm = tip_model(spark, data_dir)
    prepared = training.prepare_training_rows(inputs.labelled_training_year(spark, data_dir))
    fitted_on = training.probability_of_good_tip(tm.model, prepared.where("is_train AND usable"), ["label"])
    choices = {"default": training.THRESHOLD, "tuned": evaluation.best_f1_threshold(fitted_on, score="probability")}
    holdout = score_holdout(spark, data_dir).select("label", "probability")
    above = F.explode(F.array(*(F.struct(F.lit(c).alias("choice"), F.lit(float(t)).alias("threshold")) for c, t in choices.items())))
    judged = holdout.select("label", "probability", above.alias("c")).select("label", "probability", "c.*")
    hit, good = F.col("probability") > F.col("threshold"), F.col("label") == 1.0
    cells = judged.groupBy("choice", "threshold").agg(
        F.count_if(~good & ~hit).alias("tn"), F.count_if(~good & hit).alias("fp"), F.count_if(good & ~hit).alias("fn"), F.count_if(good & hit).alias("tp")
    )
    return evaluation.metrics_from_cells(cells).drop("majority_share")


def _slot_names(spark: SparkSession, data_dir: str, tm: training.TrainedModel) -> list[str]:
    """Feature names from the assembler's output metadata (model-sized); no data is read."""
    empty = inputs.labelled_training_year(spark, data_dir).limit(0)
    meta = tm.model.transform(empty).schema["features"].metadata.get("ml_attr", {}).get("attrs", {})
    names = {a["idx"]: a.get("name", "") for group in meta.values() for a in group}
    return [names.get(i, "") for i in range(len(names))]


def _holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = training.prepare_training_rows(inputs.labelled_training_year(spark, data_dir))
    return prepared.where(~F.col("is_train") & F.col("usable"))


def score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable hold-out rows scored by the chosen model."""
    tm = tip_model(spark, data_dir)
    return training.probability_of_good_tip(tm.model, _holdout(spark, data_dir), LABELLED_COLUMNS)


def holdout_report(scored: DataFrame) -> DataFrame:
    """One row of hold-out metrics from scored rows."""
    metrics = evaluation.classification_metrics(scored)
    auc = evaluation.area_under_roc(scored, score="probability")
    return metrics.select(
        (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("holdout_rows"),
        "tn",
        "fp",
        "fn",
        "tp",
        auc.select("auc").scalar().alias("auc"),
        "accuracy",
        "precision",
        "recall",
        "f1",
        "majority_share",
    )


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and tune (or reuse the stored model), persist the scored hold-out rows beside the
    model, and report hold-out metrics."""
    tm = tip_model(spark, data_dir)
    scored_uri = f"{tm.uri}/holdout_scored"
    if not path_exists(spark, f"{scored_uri}/_SUCCESS"):
        training.probability_of_good_tip(tm.model, _holdout(spark, data_dir), LABELLED_COLUMNS).write.mode(
            "overwrite"
        ).parquet(scored_uri)
    return holdout_report(spark.read.parquet(scored_uri))


def tip_model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out rows of the chosen model in ten probability bins, with observed good-tip share."""
    train_and_evaluate(spark, data_dir).collect()
    return reports.calibration_table(spark.read.parquet(f"{tip_model(spark, data_dir).uri}/holdout_scored"))


def _score_trusted(spark: SparkSession, data_dir: str, trusted: DataFrame) -> DataFrame:
    tm = tip_model(spark, data_dir)
    usable = label_trips(trusted).where(encoding.numeric_features_complete())
    return training.probability_of_good_tip(tm.model, usable, LABELLED_COLUMNS)


def batch_score_month(spark: SparkSession, data_dir: str, month: str = SCORED_MONTH) -> DataFrame:
    """Score one later file month with the 2020 model and write it partitioned by month."""
    cleaned = inputs.in_month(inputs.cleaned(spark, data_dir), month)
    scored = _score_trusted(spark, data_dir, trip_features(cleaned, inputs.zone_map(spark, data_dir)))
    uri = f"{new_run_dir(spark, 'batch_score_month')}/scored"
    write_new_dataset(scored, uri)
    return read_dataset(spark, uri, SCORED_COLUMNS, schema=scored.schema)


def model_drift_by_month(spark: SparkSession, data_dir: str, months: tuple[str, str] = DRIFT_MONTHS) -> DataFrame:
    """Rows, positives, exact AUC and accuracy of the 2020 model per later file month."""
    first, last = months
    cleaned = inputs.in_months(inputs.cleaned(spark, data_dir), inputs.month_range(last, first=first))
    trusted = trip_features(cleaned, inputs.zone_map(spark, data_dir))
    scored = (
        _score_trusted(spark, data_dir, trusted)
        .select(source_month("source_file").alias(MONTH_PARTITION), "label", "probability", "prediction")
    )
    scored = checkpointed(scored)
    counts = scored.groupBy(MONTH_PARTITION).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 1.0).alias("positives"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
    )
    auc = evaluation.area_under_roc(scored, score="probability", group_cols=[MONTH_PARTITION])
    return counts.join(auc, MONTH_PARTITION, "left").select(MONTH_PARTITION, "rows", "positives", "auc", "accuracy")


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything the model report shows, as long-form rows (section, name, key, value):
    hold-out confusion cells, metrics, exact ROC points, tuning table, chosen parameters,
    correlations among the trip measures, and trip counts per month and pickup borough."""
    tm = tip_model(spark, data_dir)
    train_and_evaluate(spark, data_dir).collect()
    scored = spark.read.parquet(f"{tm.uri}/holdout_scored")
    trusted = inputs.trusted(spark, data_dir)

    def rows(df: DataFrame, section: str, name, key, value) -> DataFrame:
        return df.select(
            F.lit(section).alias("section"),
            name.cast("string").alias("name"),
            key.cast("string").alias("key"),
            value.cast("double").alias("value"),
        )

    cm = evaluation.confusion_matrix(scored)
    metrics = holdout_report(scored)
    curve = checkpointed(evaluation.roc_curve(scored, score="probability"))
    metric_names = ["holdout_rows", "tn", "fp", "fn", "tp", "auc", "accuracy", "precision", "recall", "f1", "majority_share"]
    parts = [
        rows(cm, "confusion_matrix", F.concat(F.lit("label="), F.col("label")), F.lit("pred_0"), F.col("pred_0")),
        rows(cm, "confusion_matrix", F.concat(F.lit("label="), F.col("label")), F.lit("pred_1"), F.col("pred_1")),
        rows(
            metrics.select(F.inline(F.array(*[F.struct(F.lit(n).alias("n"), F.col(n).cast("double").alias("v")) for n in metric_names]))),
            "holdout_metrics",
            F.col("n"),
            F.lit(None),
            F.col("v"),
        ),
        rows(curve, "roc_fpr", F.col("point"), F.col("threshold"), F.col("fpr")),
        rows(curve, "roc_tpr", F.col("point"), F.col("threshold"), F.col("tpr")),
        rows(tm.cv_table, "cross_validation", F.col("reg_param"), F.col("elastic_net_param"), F.col("mean_auc")),
        rows(best_model_params(spark, data_dir), "best_model_params", F.col("param"), F.lit(None), F.col("value")),
        rows(reports.correlation_matrix(trusted), "correlation", F.col("x"), F.col("y"), F.col("r")),
        rows(reports.rides_by_month(trusted), "rides_by_month", F.col("month"), F.lit(None), F.col("trips")),
        rows(reports.rides_by_borough(trusted), "rides_by_borough", F.col("PULocationBorough"), F.lit(None), F.col("trips")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
