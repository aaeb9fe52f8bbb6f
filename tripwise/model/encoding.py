"""Feature layout of the good-tip model.

The vector is a run of one-hot blocks followed by four numbers:
- each string category is indexed by falling frequency (ties by value) and one-hot encoded with
  k slots for k values; NULL or a value unseen when fitting sets no slot;
- each integer calendar field is one-hot encoded on its raw value with max + 1 slots (so a year
  takes about 2,000 slots); a value above the fitted maximum sets no slot;
- then trip_miles, trip_time, base_passenger_fare and wait_minutes.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    CountVectorizerModel,
    OneHotEncoder,
    OneHotEncoderModel,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.model.split import dealt_evenly
from tripwise.schema import CALENDAR_COLUMNS, CATEGORY_COLUMNS, NUMERIC_FEATURES

ENCODED_COLUMNS = CATEGORY_COLUMNS + CALENDAR_COLUMNS


def _idx(c: str) -> str:
    return f"{c}_index"


def _vec(c: str) -> str:
    return f"{c}_vector"


def feature_stages(categories: list[str] = CATEGORY_COLUMNS) -> list:
    """Indexer, the two encoders and the assembler, in order, for the given string categories."""
    indexer = StringIndexer(
        inputCols=categories,
        outputCols=[_idx(c) for c in categories],
        stringOrderType="frequencyDesc",
        handleInvalid="keep",
    )
    # The indexer's "keep" bucket is the last of k + 1 values; dropLast removes its slot.
    category_encoder = OneHotEncoder(
        inputCols=[_idx(c) for c in categories],
        outputCols=[_vec(c) for c in categories],
        dropLast=True,
        handleInvalid="error",
    )
    # Raw integers get max + 1 slots plus an invalid slot for larger values, which dropLast removes.
    calendar_encoder = OneHotEncoder(
        inputCols=CALENDAR_COLUMNS,
        outputCols=[_vec(c) for c in CALENDAR_COLUMNS],
        dropLast=True,
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[_vec(c) for c in [*categories, *CALENDAR_COLUMNS]] + NUMERIC_FEATURES,
        outputCol="features",
        handleInvalid="error",
    )
    return [indexer, category_encoder, calendar_encoder, assembler] if categories else [calendar_encoder, assembler]


def fit_encoders(rows: DataFrame) -> PipelineModel:
    """Indexer, encoders and assembler fitted on the rows.

    A category column without any value gets no slot, like any other column of k = 0 values."""
    filled = rows.agg(*(F.count(c).alias(c) for c in CATEGORY_COLUMNS)).first()
    return Pipeline(stages=feature_stages([c for c in CATEGORY_COLUMNS if filled[c]])).fit(rows)


def numeric_features_complete() -> Column:
    """Rows the model can use: no NULL or NaN numeric feature."""
    cond = None
    for c in NUMERIC_FEATURES:
        ok = F.col(c).isNotNull() & ~F.isnan(F.col(c))
        cond = ok if cond is None else cond & ok
    return cond


def one_hot_layout(labelled: DataFrame, category_index: DataFrame) -> DataFrame:
    """One row per encoded column: column_name, position (1-based), slots and first_slot (the
    block's 0-based offset in the feature vector)."""
    spark = labelled.sparkSession
    positions = spark.createDataFrame(
        [(c, i + 1) for i, c in enumerate(ENCODED_COLUMNS)], "column_name string, position int"
    )
    cat_slots = category_index.groupBy("column_name").agg(F.count(F.lit(1)).cast("int").alias("slots"))
    maxima = labelled.agg(*[F.max(c).alias(c) for c in CALENDAR_COLUMNS])
    int_slots = maxima.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), (F.coalesce(F.col(c), F.lit(-1)) + 1).cast("int").alias("slots"))
                    for c in CALENDAR_COLUMNS
                ]
            )
        )
    )
    slots = positions.join(cat_slots.unionByName(int_slots), "column_name", "left").fillna(0, ["slots"])
    before = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    return slots.select(
        "column_name",
        "position",
        "slots",
        F.coalesce(F.sum("slots").over(before), F.lit(0)).cast("int").alias("first_slot"),
    )


def assemble_features(labelled: DataFrame) -> DataFrame:
    """Each usable labelled row's feature vector as an array of doubles, with its label.

    Indexer and encoders are fitted on all labelled rows, so the layout is the one
    one_hot_layout reports; rows lacking a numeric feature are then left out and assembled."""
    usable = labelled.where(numeric_features_complete()).select(*ENCODED_COLUMNS, *NUMERIC_FEATURES, "label")
    encoded = with_features(fit_encoders(labelled), dealt_evenly(usable))
    return encoded.select(vector_to_array("features").alias("features"), "label")


def slot_terms(encoders: PipelineModel) -> list[tuple[str, str | None]]:
    """The column and value that each slot of the feature vector stands for, in order; numeric
    features have no value."""
    terms = []
    for stage in encoders.stages:
        if isinstance(stage, StringIndexerModel):
            terms += [(c[: -len(_idx(""))], v) for c, values in zip(stage.getOutputCols(), stage.labelsArray) for v in values]
        elif isinstance(stage, OneHotEncoderModel) and stage.getInputCols() == CALENDAR_COLUMNS:
            terms += [(c, str(v)) for c, size in zip(CALENDAR_COLUMNS, stage.categorySizes) for v in range(size)]
    return terms + [(c, None) for c in NUMERIC_FEATURES]


def with_features(encoders: PipelineModel, rows: DataFrame) -> DataFrame:
    """The rows with the features vector that the encoders give them.

    The encoders build a vector for each column of a row before they join them, which takes most of the
    time of a fit. Here the slots of all encoded columns are looked up at once, by column and value."""
    slots = [f"{c}={v}" for c, v in slot_terms(encoders) if v is not None]
    values = F.array_compact(F.array(*(F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in ENCODED_COLUMNS)))
    one_hot = CountVectorizerModel.from_vocabulary(slots, inputCol="encoded_values", outputCol="one_hot")
    assembler = VectorAssembler(inputCols=["one_hot", *NUMERIC_FEATURES], outputCol="features", handleInvalid="error")
    return assembler.transform(one_hot.transform(rows.withColumn("encoded_values", values))).drop("encoded_values", "one_hot")
